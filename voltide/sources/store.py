"""Versioned table store on any Hadoop file system.

Each write goes to a fresh version folder; a version becomes visible once
Spark's commit marker ``_SUCCESS`` is in it, so a reader sees either the
old or the new table, never a half-written one.  Old versions are kept, and
replacing a table is the atomic appearance of a newer committed version.
Only the intermediate tables of a :class:`Workspace` are ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltide.session import store_root

VERSION_PREFIX = "v-"


def default_store(spark: SparkSession) -> str:
    """Tables live under the cluster's shared checkpoint folder."""
    return f"{store_root(spark)}/voltide-store"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as listings report it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def write_version(df: DataFrame, store: str, name: str, partition_by: Sequence[str] = (),
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name`` and return its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{store.rstrip('/')}/{name}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return qualify(df.sparkSession, path)


def committed_versions(spark: SparkSession, store: str, name: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    fs, base = _fs(spark, f"{store.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(child.toString())
    return sorted(out)


def latest_version(spark: SparkSession, store: str, name: str) -> str | None:
    versions = committed_versions(spark, store, name)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, path: str, like: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one version back, with the column order and types of ``like``."""
    reader = spark.read.format(fmt)
    if like is not None:
        reader = reader.schema(like.schema)
    df = reader.load(path)
    return df.select(*like.columns) if like is not None else df


def save_and_reload(df: DataFrame, store: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new version and return a DataFrame over the written files,
    which also cuts the lineage of ``df``."""
    path = write_version(df, store, name, partition_by)
    return read_version(df.sparkSession, path, like=df)


class Workspace:
    """Intermediate tables of one job run, in a folder of their own.

    :meth:`save` cuts a plan at a written table; :meth:`drop` removes tables
    of this workspace once nothing reads them any more, so that a long job
    holds no more disk than its open steps need.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{default_store(spark)}/work/{job}-{uuid.uuid4().hex[:12]}"
        self._paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as table ``name`` and read back; an earlier table of that name stays until dropped."""
        path = f"{self.root}/{name}-{len(self._paths)}"
        df.write.parquet(path)
        saved = read_version(self.spark, path, like=df)
        self._paths[path] = name
        return saved

    def drop(self, *names: str) -> None:
        """Delete the tables saved under these names so far."""
        for path in [p for p, name in self._paths.items() if name in names]:
            fs, p = _fs(self.spark, path)
            fs.delete(p, True)
            self._paths[path] = ""
