"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

import random
from collections import Counter

import pytest

from voltide.llm import spelling


def plain_distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(counts, ratio=5):
    n = {w: c for w, c in counts.items() if w is not None and len(w) >= 6 and c >= 5}
    form, near_count = {}, {}
    for word in n:
        near = [o for o in n if plain_distance_is_one(word, o)]
        near_count[word] = len(near)
        best = min(near, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best is not None and n[best] >= ratio * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root] is not None:
            root = form[root]
        out.add((word, form[word], root, n[word], near_count[word], n.get(form[word])))
    return out


@pytest.fixture(scope="module")
def counts():
    pick = random.Random(8)
    words = Counter({"overlook": 40_000})
    bases = ["".join(pick.choices("abcdefgyzéü", k=pick.randrange(5, 12))) for _ in range(40)]
    for _ in range(1500):
        word = list(pick.choice(bases))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(word))
            word[at:at + pick.randrange(2)] = pick.choice(["", "a", "é", "q"])
        words["".join(word)] += int(5 ** pick.uniform(0, 6))
    return words


@pytest.mark.parametrize("block_words", [50_000, 9])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, counts, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    expected = plain_variants(counts)
    assert len({r[1] for r in expected}) > 20 and any(r[1] != r[2] for r in expected if r[1])
    rows = [(w, c, "x", 1) for w, c in counts.items()] + [(None, 100, "x", 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, part string, size int"))
    assert {tuple(r) for r in found.collect()} == expected


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = ["One two-two ONE", "Été ÉTÉ x1y", None, "", "12 !", "long " * 200_000]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {
        ("one", 2), ("two", 2), ("Été", 1), ("ÉtÉ", 1), ("x", 1), ("y", 1), ("long", 200_000)}


def test_empty_tables_and_bad_ratios(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, ratio=1)
