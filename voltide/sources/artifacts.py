"""Model artifacts: MLlib models and JSON metadata in versioned folders.

Each save goes to a fresh version folder of the shared store, holding the
MLlib model (when there is one) under ``model/`` and the metadata (feature
names, parameters, fit time, scalers, centroids, coefficients) as a one-line
JSON text file under ``meta/``.

A release names the versions of several tables and artifacts that belong
together.  It exists once its own metadata is committed, so a reader gets all
of its parts or an older release, never a mixture.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from voltide.sources.store import qualify


def save_artifact(spark: SparkSession, store: str, name: str, metadata: dict, model=None) -> str:
    """Save ``metadata`` (and an MLlib ``model``) as a new version; returns its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{store.rstrip('/')}/artifacts/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    meta = {"name": name, "saved_at": dt.datetime.now(dt.timezone.utc).isoformat(), **metadata}
    if model is not None:
        model.write().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(meta, default=str),)], "value string").coalesce(1).write.text(f"{path}/meta")
    return qualify(spark, path)


def load_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


def latest_artifact(spark: SparkSession, store: str, name: str) -> str | None:
    """Newest saved version of an artifact whose metadata was committed."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/artifacts/{name}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    done = [st.getPath().toString() for st in fs.listStatus(base)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "meta/_SUCCESS"))]
    return sorted(done)[-1] if done else None


def publish_release(spark: SparkSession, store: str, name: str, parts: Mapping[str, str], **metadata) -> str:
    """Commit saved tables and artifacts, given as part names and paths, as one release; returns its path."""
    return save_artifact(spark, store, f"releases/{name}", {**metadata, "parts": dict(parts)})


def latest_release(spark: SparkSession, store: str, name: str) -> dict | None:
    """The metadata of the newest release, with the path of each part under ``parts``, or None."""
    path = latest_artifact(spark, store, f"releases/{name}")
    return load_metadata(spark, path) if path else None
