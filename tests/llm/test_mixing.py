"""Source mixes against a plain sharing-out of words.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from voltide.llm.mixing import FADING_SCHEDULES, mix_sources, reached_at, training_order

SCHEMA = "doc_id long, text string, source string, size int, place int, taken int"


def plain_targets(sizes, weights, words, limit):
    """Share words by weight; give what a full source cannot take to the others, one full source at a time."""
    targets, open_sources = {}, set(sizes)
    while open_sources:
        per_weight = (words - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * per_weight > limit * sizes[s]]
        if not full:
            return targets | {s: weights[s] * per_weight for s in open_sources}
        targets[full[0]] = limit * sizes[full[0]]
        open_sources.remove(full[0])
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(3)
    names = ["hot"] * 6 + ["a", "b", "é", None]
    rows = [(k, " ".join(["w"] * pick.randrange(60)), names[pick.randrange(10)], 1, 1, 1) for k in range(900)]
    rows += [(2000, None, "a", 1, 1, 1), (2001, " \n", "b", 1, 1, 1), (2002, "w\t" * 40_000, "hot", 1, 1, 1), (3, rows[3][1], rows[3][2], 1, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_sources_reach_their_targets(docs):
    found = mix_sources(docs, FADING_SCHEDULES, share=1.5).toPandas()
    found["source"] = found["source"].fillna("~null")
    expected_sizes = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert len(found) == 904 and all(expected_sizes[r.doc_id] == r.size for r in found.itertuples())
    sizes = found.groupby("source")["size"].sum().to_dict()
    weights = dict(zip(["a", "b", "hot", "é", "~null"], [5, 2, 1, 5, 2]))
    expected = plain_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for name, group in found.groupby("source"):
        assert group["target"].iloc[0] == pytest.approx(expected[name])
        assert group["taken"].sum() == pytest.approx(expected[name], abs=0.51)
    assert (found["taken"] <= 2 * found["size"]).all()


def test_mix_does_not_depend_on_partitions(docs):
    first, second = (sorted(mix_sources(d, FADING_SCHEDULES).drop("uses").collect(), key=repr) for d in (docs, docs.repartition(3)))
    assert first == second


def test_each_stretch_of_training_follows_the_schedules(spark):
    rows = [(k, "five words in each text", "ab"[k % 2], 1, 1, 1) for k in range(4000)]
    order = training_order(mix_sources(spark.createDataFrame(rows, SCHEMA), [[1.0, 3.0], [3.0, 1.0]])).toPandas()
    assert order["position"].is_monotonic_increasing and order["words"].sum() == 20_000
    for start in (0.0, 0.25, 0.5, 0.75):
        part = order[(order["position"] >= start) & (order["position"] < start + 0.25)]
        rising = 1 + 2 * (start + 0.125)
        assert part[part["source"] == "a"]["words"].sum() / part["words"].sum() == pytest.approx(rising / 4, abs=0.01)


def test_demand_is_inverted_exactly(spark):
    schedules = [[0.0, 2.0, 0.0], [1.0, 1.0, 1.0]]
    asked = spark.createDataFrame([(0, 0.0), (0, 0.125), (0, 0.5), (0, 0.875), (1, 0.3), (1, 1.0)], "schedule int, demand double")
    found = [r[0] for r in asked.select(reached_at(F.col("demand"), F.col("schedule"), schedules)).collect()]
    assert found == pytest.approx([0, 0.25, 0.5, 0.75, 0.3, 1.0])


def test_empty_tables_and_wordless_sources(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), FADING_SCHEDULES).count() == 0
    only = mix_sources(spark.createDataFrame([(1, None, None, 1, 1, 1)], SCHEMA), FADING_SCHEDULES).first()
    assert (only["taken"], only["target"], only["uses"]) == (0, 0.0, [])
