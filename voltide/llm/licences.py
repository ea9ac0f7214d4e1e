"""Licence scans: normalised text compared with licence templates.

Every line, and every paragraph of several lines, is compared with the
templates by the Dice coefficient of their distinct word bigrams.  The
coefficient cannot reach the threshold unless the two set sizes are close,
so a passage is only compared with the templates in its size range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.text_arrays import ALPHANUMERIC, shingles, text_slices, word_hashes, word_ngrams

#: Notices and opening passages of common licences, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
                   "implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Proprietary", "All rights reserved."),
]


def _bigrams(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        out += shingles(*word_hashes(data, offsets, ALPHANUMERIC), 2)
    return out


def _passages(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Starts and ends of all lines, and of all paragraphs that have more than one line."""
    breaks = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    starts, ends = breaks[:-1], breaks[1:]
    if not len(starts):
        return []
    blank = np.add.reduceat(data > 32, starts) == 0
    opens = ~blank & np.concatenate([[True], blank[:-1] | np.isin(starts[1:], offsets)])
    closes = ~blank & np.concatenate([blank[1:] | np.isin(ends[:-1], offsets), [True]])
    first, last = starts[opens], ends[closes]
    several = np.searchsorted(starts, last) - np.searchsorted(starts, first) > 1
    return [(starts[~blank], ends[~blank]), (first[several], last[several])]


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, doc_id: str = "doc_id",
                  text: str = "text", threshold: float = 0.8) -> DataFrame:
    """All lines and paragraphs whose Dice coefficient with a template is at least ``threshold``.

    Words are runs of letters and digits, A-Z lower-cased; a passage of one
    word is one bigram.  Each passage gets its most similar template, the
    earlier one of equals.  A paragraph is reported besides its lines only
    if its lines alone do not match as well.  Null texts have no passage.
    Returns ``doc_id``, ``licence``, ``dice`` and the ``notice`` itself.
    """
    sets = _bigrams([t for _, t in templates])
    known = np.unique(np.concatenate(sets))
    sizes = np.array([len(s) for s in sets])
    # 2 min(a, b) / (a + b) >= threshold bounds the size of a passage for each template.
    lower, upper = sizes * threshold / (2 - threshold), sizes * (2 - threshold) / threshold

    def scan(batches):
        for batch in batches:
            found = []
            for start, stop, data, offsets in text_slices(batch.column("text")):
                matched = {}
                for starts, ends in _passages(data, offsets):
                    if not len(starts):
                        continue
                    edges = np.ravel(np.stack([starts, ends], 1))
                    bounds, at = np.unique(edges, return_inverse=True)
                    words, first = word_hashes(data, np.concatenate([[0], bounds, [len(data)]]), ALPHANUMERIC)
                    begin, end = first[at[0::2] + 1], first[at[1::2] + 1]
                    grams, _ = word_ngrams(words, np.array([0, len(words)]), 2)
                    shared = np.concatenate([[0], np.cumsum(np.isin(grams, known)), [0]])
                    shared[-1] = shared[-2]
                    # Repeated bigrams only make a passage longer, so its words bound the size from above alone.
                    likely = ((end - begin == 1) | (shared[np.maximum(end - 1, begin)] > shared[begin])) & (end - begin >= lower.min())
                    for k in np.flatnonzero(likely):
                        own = shingles(words[begin[k]:end[k]], np.array([0, end[k] - begin[k]]), 2)[0]
                        fits = np.flatnonzero((lower <= len(own)) & (len(own) <= upper))
                        scores = [2 * len(np.intersect1d(own, sets[t], assume_unique=True)) / (len(own) + sizes[t]) for t in fits]
                        if not scores or max(scores) < threshold:
                            continue
                        row = int(np.searchsorted(offsets, starts[k], side="right")) - 1
                        best = (max(scores), templates[fits[int(np.argmax(scores))]][0])
                        inside = [s for (a, b), (s, _, _) in matched.items() if starts[k] <= a and b <= ends[k]]
                        if best[0] > max(inside, default=0):
                            matched[starts[k], ends[k]] = (*best, start + row)
                found += [(row, licence, dice, data[a:b].tobytes().decode("utf-8", "replace").strip())
                          for (a, b), (dice, licence, row) in sorted(matched.items())]
            rows, licences, dice, notices = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(licences, pa.string()),
                pa.array(dice, pa.float64()), pa.array(notices, pa.string())], ["doc", "licence", "dice", "notice"])

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return (rows.mapInArrow(scan, f"doc {docs.schema[doc_id].dataType.simpleString()}, licence string, dice double, notice string")
            .withColumnRenamed("doc", doc_id))


def document_licences(spark: SparkSession, data: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(spark.read.parquet(f"{data}/documents.parquet"))
