"""All stages of the corpus pipeline on a small table.  All texts are made up for the test."""

import base64
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

VOWELS, CONSONANTS = "aeiou", "bdfglmnprst"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(CONSONANTS) + pick.choice(VOWELS) for _ in range(pick.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 40)
    noise = base64.b64encode(random.Random(1).randbytes(3000)).decode()
    rows = [(k, prose(k, 200), "xx", f"s{k % 5}") for k in range(60)]
    rows += [(100, rows[3][1] + " end", "xx", "s1"), (101, prose(101, 100) + " " + item + " " + prose(102, 100), "xx", "s2"),
             (102, noise, None, "s3"), (103, None, "xx", None), (104, "", "xx", "s1"), (105, "12 34", "xx", "s1"), (5, rows[5][1], "xx", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.char_length("text"))
    # Columns named like those that the stages work with.
    docs = docs.withColumns({c: F.lit(1) for c in ("score", "lang_pred", "difference", "component", "line")})
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed == set(range(60))


def test_a_corpus_without_stated_languages_is_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(60), 100, 101, 102}


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
