"""Group spelling variants of a corpus's words with a trie of letter counts.

Words are arranged by how often they have each letter, one letter after the
other.  One inserted, deleted or replaced letter gives a word at most one
more of some letter and at most one less of another, so a depth-first search
that may spend one surplus and one deficit reaches every word within one
edit; the words at the leaves are then compared letter by letter.

The top of the trie, counts of three wide groups of letters, deals the words
out to tasks.  A word is indexed under its own counts and searched for under
those within reach, once for each pair of words.  Large parts are cut into
blocks, so no task holds more than a block of the index and a block of the
words that search it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from voltide.sources.store import Workspace

LETTERS = "A-Za-zÀ-ÿ"
_RUNS = re.compile(f"[{LETTERS}]+")
_LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}
#: Different words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: The trie's levels: letters, frequent ones first.  Other letters are only compared at the leaves.
LEVELS = "etaoinshrdlucmfwypvbgkjqxz"
#: A branch with so few words is a leaf; so many pairs are compared there at once.
LEAF_WORDS = 32
LEAF_PAIRS = 1 << 20
#: Groups of letters, by code point, whose counts deal the words out.
WIDE = 3
#: Expected words in a block of the index, and in a block of searching words.
BLOCK_WORDS = 100_000
#: Searching words per task.
TASK_WORDS = 30_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word, with A-Z in lower case, occurs in all texts: ``(word, n)``.

    Words are runs of Latin letters.  Tasks add up words before the exchange.
    """
    def count(batches):
        held = Counter()

        def batch():
            folded = Counter()
            for word, n in held.items():
                folded[word.lower() if word.isascii() else word.translate(_LOWER)] += n
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(folded), pa.string()), pa.array(list(folded.values()), pa.int64())], ["word", "n"])

        for texts in batches:
            for value in texts.column(0):
                held.update(_RUNS.findall(value.as_py() or ""))
                if len(held) > HELD_WORDS:
                    yield batch()
        yield batch()

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return k < len(a) and a[k + 1:] == b[k + 1:]
    return len(b) - len(a) == 1 and a[k:] == b[k + 1:]


def _part_hashes(words: list[str], short: int) -> np.ndarray:
    """Hashes of the first one, two and three quarters of each word, and of what follows them.

    Quarters are those of a word that is ``short`` letters shorter; the parts at the end are as long as there.
    """
    out = np.empty((len(words), 6), np.int64)
    for k, word in enumerate(words):
        size = len(word) - short
        cuts = (size // 4, size // 2, size * 3 // 4)
        out[k] = [*[hash(word[:cut]) for cut in cuts], *[hash(word[cut + short:]) for cut in cuts]]
    return out.T.copy()


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has the letter of each level."""
    level = np.full(129, len(LEVELS))
    level[[ord(letter) for letter in LEVELS]] = np.arange(len(LEVELS))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(words)), [len(word) for word in words])
    cells = rows * (len(LEVELS) + 1) + level[np.minimum(letters, 128)]
    return np.bincount(cells, minlength=len(words) * (len(LEVELS) + 1)).reshape(len(words), -1)[:, :-1]


def pairs_within_reach(indexed: list[str], asking: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of indexed and asking words that may be one edit apart.

    All indexed words have the same length, and asking words have it too or
    are one letter shorter.  The trie of the indexed words is walked
    depth-first, once for all asking words: each branch is entered by those
    whose budget leads there.  One edit leaves three quarters of a word
    alone, so at a leaf only pairs that agree on all but one quarter remain.
    """
    if not indexed:
        return
    index_counts, asking_counts = letter_counts(indexed), letter_counts(asking)
    index_parts, asking_parts = (_part_hashes(indexed, 0), _part_hashes(indexed, 1)), _part_hashes(asking, 0)
    shorter = len(indexed[0]) - np.array([len(word) for word in asking], int)
    everyone = np.ones(len(asking), bool)
    open_nodes = [(np.arange(len(indexed)), np.arange(len(asking)), everyone, everyone, 0)]
    while open_nodes:
        here, who, surplus, deficit, depth = open_nodes.pop()
        if len(here) > LEAF_WORDS and depth < len(LEVELS):
            own, other = asking_counts[who, depth], index_counts[here, depth]
            for count in np.unique(other):
                more, less = own == count - 1, own == count + 1
                enter = np.flatnonzero((own == count) | (more & surplus) | (less & deficit))
                if len(enter):
                    open_nodes.append((here[other == count], who[enter], (surplus & ~more)[enter], (deficit & ~less)[enter], depth + 1))
            continue
        step = max(1, LEAF_PAIRS // len(here))
        for start in range(0, len(who), step):
            for short, parts in enumerate(index_parts):
                some = who[start:start + step]
                some = some[shorter[some] == short]
                asked, found = np.nonzero((parts[1][here] == asking_parts[1][some, None]) | (parts[4][here] == asking_parts[4][some, None]))
                asked, found = some[asked], here[found]
                first, rest = (parts[k:k + 3, found] == asking_parts[k:k + 3, asked] for k in (0, 3))
                close = rest[0] | (first[0] & rest[1]) | (first[1] & rest[2]) | first[2]
                yield found[close], asked[close]


@F.pandas_udf(ArrayType(StringType()))
def _parts_in_reach(words: pd.Series) -> pd.Series:
    """The word's own part, then those of words one letter longer, and of other words of its length with a greater name."""
    def named(counts):
        return "-".join(map(str, counts))

    def reach(word):
        counts = [0] * WIDE
        for letter in word:
            counts[ord(letter) % WIDE] += 1
        longer = [[c + (k == more) for k, c in enumerate(counts)] for more in range(WIDE)]
        replaced = [[c - (k == less) for k, c in enumerate(other)] for other in longer for less in range(WIDE)]
        own = named(counts)
        return [own, *map(named, longer), *{name for name in map(named, replaced) if name > own}]

    return words.map(reach)


def _search(part: pd.DataFrame) -> pd.DataFrame:
    """For each word with near ones among the pairs of two blocks: how many, and the most frequent of them."""
    n, near = dict(zip(part["word"], part["n"])), {}
    indexed, asking = part.loc[part["indexed"], "word"].tolist(), part.loc[~part["indexed"], "word"].tolist()
    at_home = part.loc[~part["indexed"], "at_home"].tolist()
    for found, asked in pairs_within_reach(indexed, asking):
        for k, j in zip(found.tolist(), asked.tolist()):
            word, other = asking[j], indexed[k]
            # In a word's own part both of a pair ask for each other.
            if (not at_home[j] or word < other) and one_edit_apart(word, other):
                near.setdefault(word, []).append(other)
                near.setdefault(other, []).append(word)
    best = {word: min(others, key=lambda other: (-n[other], other)) for word, others in near.items()}
    return pd.DataFrame([(word, len(near[word]), other, n[other]) for word, other in best.items()],
                        columns=["word", "n_near", "best", "best_n"])


def near_words(words: DataFrame, work: Workspace) -> DataFrame:
    """For each of the different words in ``words(word, n)`` with a near one: ``word``, ``n_near``, ``best``, ``best_n``."""
    placed = work.save(words.withColumn("parts", _parts_in_reach("word")), "placed-words")
    indexed = placed.select("word", "n", F.col("parts")[0].alias("part"), F.lit(False).alias("at_home"), F.lit(True).alias("indexed"))
    asking = (placed.select("word", "n", F.posexplode("parts").alias("place", "part"))
              .select("word", "n", "part", (F.col("place") == 0).alias("at_home"), F.lit(False).alias("indexed")))
    blocks = work.save(
        indexed.groupBy("part").agg(F.count("*").alias("size")).join(asking.groupBy("part").agg(F.count("*").alias("asked")), "part")
        .select("part", "asked", F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("index_blocks"),
                F.ceil(F.col("asked") / BLOCK_WORDS).cast("int").alias("asking_blocks")), "word-blocks")

    def dealt(rows, own, others):
        """Each row in a block of its own side, once for every block of the other side."""
        return rows.join(blocks, "part").select(*rows.columns, F.pmod(F.xxhash64("word"), own).cast("int").alias(own),
                                                F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others))

    met = dealt(indexed, "index_blocks", "asking_blocks").unionByName(dealt(asking, "asking_blocks", "index_blocks"))
    # The rows are few bytes but much work, so their number decides how many tasks share them.
    tasks = math.ceil((blocks.agg(F.sum("asked")).first()[0] or 0) / TASK_WORDS) + 1
    found = (met.repartition(tasks, "part", "index_blocks", "asking_blocks").groupBy("part", "index_blocks", "asking_blocks")
             .applyInPandas(_search, "word string, n_near bigint, best string, best_n bigint"))
    first = F.min(F.struct((-F.col("best_n")).alias("order"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", "first.best", (-F.col("first.order")).alias("best_n")))


def spelling_variants(counts: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: float = 5) -> DataFrame:
    """The common form of each rare spelling among the words in ``counts(word, n)``.

    Only words of ``min_letters`` characters and ``min_count`` occurrences on
    take part.  A word's ``form`` is the most frequent word one edit away
    (the first in code-point order among equals), if that is at least
    ``ratio`` times as frequent, else null.  ``root`` is where the forms lead
    in the end, the word itself if it has none.  Rows with a null word are
    left out, and the counts of repeated rows are added.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    work = Workspace(counts.sparkSession, "spelling")
    words = work.save(counts.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                      .where(F.col("n") >= min_count), "words")
    has_form = F.col("best_n") >= ratio * F.col("n")
    formed = work.save(words.join(near_words(words, work), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("best")).alias("form"),
        F.when(has_form, F.col("best_n")).alias("form_n")), "forms")
    # Each step doubles the length of the way that is followed; a form is ``ratio`` times as frequent, which bounds it.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log((formed.agg(F.max("n")).first()[0] or 1) / min_count + 1, ratio) + 1
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
