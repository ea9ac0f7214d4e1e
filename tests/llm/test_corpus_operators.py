"""Corpus operators on small hand-made rows, odd ones included.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from voltide.llm import contamination, fingerprints, language_id, licences, line_dedup, packing, personal_data, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("ra", "lo", "ne") for c in ("s", "n", "t", "k")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(10)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    long_text = prose(1, 400)
    return spark.createDataFrame(
        [(0, long_text, "en", "a"), (1, long_text, "en", "a"), (2, long_text.replace(" ", "  ", 1) + " end", None, "b"),
         (3, None, "en", None), (4, "", None, "a"), (5, " \t\n ", "en", "a"), (6, "one", "en", "a"), (7, prose(7, 9000), "en", "c")],
        SCHEMA).withColumn("component", F.lit("an extra column")).withColumn("score", F.lit(1)).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contained_items_are_found_whatever_the_length(spark, odd, empty):
    item = " ".join(prose(7, 9000).split()[5000:5030])
    items = spark.createDataFrame([(1, item.upper() + "!"), (2, "one"), (3, None), (4, prose(99, 30))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_test_items(odd, items).collect()}
    assert found == {(7, 1), (6, 2)}
    assert contamination.find_test_items(empty, items).count() == 0
    assert contamination.remove_contaminated(odd, items).count() == 6


def test_lines_within_two_edits_are_repeats(spark, empty):
    line = "a line that is long enough to be compared"
    docs = spark.createDataFrame([(1, f"{line}\nshort"), (2, f"other words in this line, quite different\n{line[:-1]}x!"), (3, f"{line}\nshort"),
                                  (4, line), (5, None), (6, "")], "doc_id long, text string")
    assert {(r.doc_id, r.line) for r in line_dedup.duplicate_lines(docs).collect()} == {(2, 1), (3, 0), (4, 0)}
    kept = {r.doc_id: r.text for r in line_dedup.remove_duplicate_lines(docs).collect()}
    assert kept[3] == "short" and 4 not in kept and kept[5] is None and kept[6] == ""
    assert line_dedup.duplicate_lines(empty).count() == 0



@pytest.mark.parametrize("block_lines", [1000, 7])
def test_repeated_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_lines):
    """Made-up lines: copies with up to four edits, some of them in one word, of a few long lines with a common start."""
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    pick = random.Random(5)
    bases = ["the same opening words of every line " + "".join(pick.choices("abcde ", k=20)).strip() + "." for _ in range(6)]
    lines = []
    for _ in range(150):
        line = list(pick.choice(bases))
        start = pick.randrange(len(line) - 8)
        for _ in range(pick.randrange(5)):
            at = pick.choice([start + pick.randrange(5), pick.randrange(1, len(line) - 1)])
            line[at:at + pick.randrange(2)] = pick.choice(["", "x", "e", "\u00e9"])
        lines.append("".join(line).strip())
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id < b.doc_id and levenshtein(a.text, b.text) <= 2"))
    expected = {r[0] for r in pairs.select("b.doc_id").distinct().collect()}
    assert 20 < len(expected) < 150
    assert {r.doc_id for r in line_dedup.duplicate_lines(docs).collect()} == expected


def test_a_line_is_compared_with_settled_lines_too(spark):
    """The last line is close to the third alone, which is itself settled as a repeat of the second."""
    lines = ["abcdefghiZklmnopqrstuvwxyzABCD", "abcdefghijklmnopqrstuvwxyzABCD", "abcdefghijKlmnopqrstUvwxyzABCD", "abcdefghijKlmnoPqrstUvwxyZABCD"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.duplicate_lines(docs).collect()} == {1, 2, 3}


def test_languages_are_told_apart_and_wordless_texts_are_undetermined(spark, empty):
    texts = {"x": "the quick brown fox jumps over the lazy dog and runs away", "y": "le renard brun saute par-dessus le chien paresseux et part"}
    docs = spark.createDataFrame([(k, t, n) for k, (n, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    filters = language_id.train_language_filters(docs)
    asked = spark.createDataFrame([(1, "the brown dog jumps"), (2, "le chien brun saute"), (3, "12 34 !"), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, filters).collect()}
    assert found == {1: "x", 2: "y", 3: "und", 4: "und", 5: "und"}
    nothing = language_id.train_language_filters(empty)
    assert {r.lang_pred for r in language_id.identify_languages(asked, nothing).collect()} == {"und"}


def test_toxicity_follows_attested_words_only(spark):
    rows = [(k, prose(k, 40) + (" " + prose(k + 999, 3) + " vilword " + prose(k + 500, 5) if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(240)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, prose(7001, 40) + " vilword " + prose(7002, 8)), (2, prose(7003, 48)), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(asked, model).collect()}
    assert found == {1: 1, 2: 0, 3: 0, 4: 0}


def test_packing_keeps_every_byte_and_no_conflict(odd, empty):
    found = packing.pack_documents(odd, capacity=4096).toPandas()
    lengths = {r.doc_id: r.n for r in odd.select("doc_id", F.octet_length("text").alias("n")).collect() if r.n}
    assert found.groupby("doc_id")["size"].sum().to_dict() == lengths
    sources = {r.doc_id: r.source for r in odd.collect()}
    found["source"] = found["doc_id"].map(sources)
    assert not found.duplicated(["bin_id", "source"]).any() and found.groupby("bin_id")["size"].sum().max() <= 4096
    assert packing.pack_documents(empty).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    bins, offsets = packing.best_fit([7, 5, 3, 3], [1, 2, 1, 4], [0, 0, 0, 0], 10)
    assert bins == [0, 1, 1, 0] and offsets == [0, 0, 5, 7]


def test_shards_are_even_and_keep_copies_together(spark, empty):
    docs = spark.createDataFrame([(k, prose(k // 2, 20 + k % 7 * 0), "en", "s") for k in range(400)] + [(400, None, None, None)], SCHEMA)
    found = sharding.shard_documents(docs, shards=5).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard").slot)
    assert found[found.doc_id < 400].groupby(found.doc_id // 2).shard.nunique().max() == 1
    assert sharding.shard_documents(empty, shards=3).count() == 0


def test_licences_are_named_and_other_lines_left(spark):
    docs = spark.createDataFrame([(1, "Text.\nreleased under the MIT license"), (2, "the license to kill"), (3, None), (4, "")], "doc_id long, text string")
    assert [(r.doc_id, r.licence) for r in licences.find_licences(docs).collect()] == [(1, "MIT")]


@pytest.mark.parametrize("licence, kind, version", [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                                                    ("AGPL-3.0", "Affero General", "3")])
def test_versions_of_a_licence_are_told_apart(spark, licence, kind, version):
    notice = (f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
              f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
    docs = spark.createDataFrame([(1, notice)], "doc_id long, text string")
    assert [r.licence for r in licences.find_licences(docs).collect()] == [licence]


def test_rare_words_beside_an_entity_seen_once_disclose_it(spark):
    # An invented name and address; every other word occurs in many lines.
    docs = spark.createDataFrame([(k, "please call us today about the order") for k in range(60)] +
                                 [(90, "please call quibblix about the order at 10.1.2.3 for vemmodar"), (91, "vemmodar"), (92, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.terms] for r in personal_data.personal_data(docs, disclosure=0.8).collect()}
    assert (12, 20) in found[90] and not found[91]
    assert all(not found[k] for k in range(60)) and (0, 6) not in found[90]


def test_personal_data_and_disclosing_words(spark):
    # Invented people, addresses and numbers.
    lines = [f"{prose(k, 6)} zorblax wrote from jo@mail.example" for k in range(5)]
    others = [(100 + k, prose(100 + k, 8)) for k in range(40)]
    docs = spark.createDataFrame(others + [(k, t) for k, t in enumerate(lines)] + [(9, "zorblax again"), (10, None), (11, "ip 10.0.0.256 or 10.0.0.25 at +1 (555) 123-4567")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert [s.kind for s in found[11].base] == ["ip", "phone"] and found[10].base == []
    assert (0, 7) in {(s.start, s.end) for s in found[9].terms}
    clean = {r.doc_id: r.text for r in personal_data.sanitised_documents(docs).collect()}
    assert clean[10] is None and "jo@" not in clean[0] and "zorblax" not in clean[9]


def test_fingerprints_tell_edits_from_other_texts(odd, spark):
    found = {r.doc_id: r for r in fingerprints.fingerprint_stability(odd).collect()}
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1
    assert found[7].near_edited > 0.5 and found[3].n_chars == 0 and len(found) == 8
    single = spark.createDataFrame([(1, "abcd" * 9)], "doc_id long, text string")
    assert fingerprints.fingerprint_stability(single).first().near_next == 1
