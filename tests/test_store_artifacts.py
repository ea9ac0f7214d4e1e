"""Versioned tables and model artifacts round-trip through the store."""

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from voltide.operators.features import FEATURES
from voltide.operators.models import assemble
from voltide.plans import models, training
from voltide.sources.artifacts import latest_artifact, load_metadata, save_artifact
from voltide.sources.store import committed_versions, latest_version, read_version, write_version


def test_versions_are_kept_and_latest_wins(spark, tmp_path):
    store = str(tmp_path / "store")
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "id int, v string")
    p1 = write_version(a, store, "t")
    p2 = write_version(b, store, "t", partition_by=["v"])
    assert committed_versions(spark, store, "t") == sorted([p1, p2])
    assert latest_version(spark, store, "t") == p2
    back = read_version(spark, p2, like=b)
    assert sorted(tuple(r) for r in back.collect()) == [(2, "y"), (3, "z")]
    assert read_version(spark, p1, like=a).count() == 1


def test_model_predicts_the_same_after_save_and_load(spark, small, tmp_path):
    store = str(tmp_path / "store")
    data, _ = models.scaled_table(spark, small)
    vec = assemble(data.withColumn("label", F.col("volatility")), FEATURES)
    train = vec.where(F.col("split") == "train")
    model = models.make_gbt({"maxDepth": 3, "maxIter": 5, "stepSize": 0.3}).fit(train)
    path = save_artifact(spark, store, "gbt_test", {"feature_names": list(FEATURES)}, model)
    assert latest_artifact(spark, store, "gbt_test") == path
    assert load_metadata(spark, path)["feature_names"] == list(FEATURES)
    loaded = GBTRegressionModel.load(f"{path}/model")
    test = vec.where(F.col("split") == "test")
    a = np.array([r.prediction for r in model.transform(test).orderBy("venue", "symbol", "date").collect()])
    b = np.array([r.prediction for r in loaded.transform(test).orderBy("venue", "symbol", "date").collect()])
    assert np.array_equal(a, b)


def test_scaler_statistics_are_stored(spark, small, tmp_path):
    store = str(tmp_path / "store")
    stats = training.scaler_statistics(spark, small, store=store).toPandas().set_index("column_name")
    assert (stats.scale > 0).all() and len(stats) == 10
    saved = latest_version(spark, store, "artifacts/scaler")
    assert saved is not None and spark.read.json(saved).count() == 10
