"""Daily candle store maintained from the tick feed as a Structured Stream.

A tick counts when it arrives (``received_at``) before the end of the UTC
day of its trade time plus the allowed lateness, and before the stream has
closed that day; other ticks are kept apart in a late-tick table, from which
:meth:`TickCandleStream.repair_late_ticks` corrects the closed days.  Each micro-batch, in ``foreachBatch``:

1. writes its counted ticks to a tick store partitioned by trade day, and
   its late ticks to the late-tick table (one folder per batch id, skipped
   when a replayed batch finds it committed, so replays never double count);
2. advances the arrival clock, the largest ``received_at`` seen, which acts
   as the stream's watermark: once the clock reaches a day's end plus the
   lateness, no later tick can count for that day;
3. appends the candles of the days that became final to the candle store,
   computed from the tick store partitions of those days only.

The Spark checkpoint records which files were consumed, so stopping and
restarting anywhere resumes without losing or repeating ticks.  Days not yet
final can be read provisionally with :func:`current_candles`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltide.operators.candles import candle_changes, daily_candles_from_ticks
from voltide.sources.store import latest_version, save_and_reload
from voltide.sources.tables import SCHEMAS

CANDLE_COLUMNS = ("venue", "symbol", "date", "open", "high", "low", "close", "volume", "ticks")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(p))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def deadline(ts: str = "ts", lateness_seconds: int = 6 * 3600):
    """End of the UTC day of ``ts`` plus the lateness."""
    next_midnight = F.date_add(F.to_date(ts), 1).cast("timestamp_ntz")
    return next_midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))


def last_final_day(clock: dt.datetime | None, lateness_seconds: int) -> dt.date | None:
    """Latest trade day whose candle can no longer change at arrival time ``clock``."""
    if clock is None:
        return None
    return (clock - dt.timedelta(seconds=lateness_seconds)).date() - dt.timedelta(days=1)


class TickCandleStream:
    """The stream and its tables under ``store``: ``ticks`` (counted, by
    trade day), ``late_ticks``, ``candles`` (final days), ``repairs`` (closed
    days that late ticks changed) and ``clock``."""

    def __init__(self, spark: SparkSession, source: str, store: str, checkpoint: str,
                 lateness_seconds: int = 6 * 3600, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.store = store.rstrip("/")
        self.checkpoint = checkpoint
        self.lateness = int(lateness_seconds)
        self.max_files = max_files_per_trigger

    # ------------------------------------------------------------ tables
    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.store}/{table}/b={batch_id:012d}"

    def clock(self) -> dt.datetime | None:
        """Arrival clock after the last committed batch."""
        if not _exists(self.spark, f"{self.store}/clock"):
            return None
        # A stop during the first write leaves a folder without data.
        r = self.spark.read.schema("clock timestamp_ntz").parquet(f"{self.store}/clock").agg(F.max("clock")).first()
        return r[0]

    def counted_ticks(self) -> DataFrame:
        schema = T.StructType([*SCHEMAS["price_ticks"].fields, T.StructField("b", T.LongType()),
                               T.StructField("date", T.DateType())])
        if not _exists(self.spark, f"{self.store}/ticks"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.store}/ticks").parquet(f"{self.store}/ticks")

    def streamed_candles(self) -> DataFrame:
        """Candles of closed days as the stream wrote them."""
        if not _exists(self.spark, f"{self.store}/candles"):
            return self.spark.createDataFrame([], _candle_schema())
        return self.spark.read.schema(_candle_schema().add("b", T.LongType())).parquet(
            f"{self.store}/candles").select(*CANDLE_COLUMNS)

    def repairs(self) -> DataFrame | None:
        """The changes that late ticks made to closed days, or None before the first repair."""
        path = latest_version(self.spark, self.store, "repairs")
        return self.spark.read.parquet(path) if path else None

    def final_candles(self) -> DataFrame:
        """Candles of closed days, with repaired days in place of streamed ones."""
        streamed, repairs = self.streamed_candles(), self.repairs()
        if repairs is None:
            return streamed
        return (streamed.join(repairs, ["venue", "symbol", "date"], "left_anti")
                .unionByName(repairs.where("change != 'removed'").select(*CANDLE_COLUMNS)))

    def late_ticks(self) -> DataFrame:
        if not _exists(self.spark, f"{self.store}/late_ticks"):
            return self.spark.createDataFrame([], SCHEMAS["price_ticks"])
        return self.spark.read.schema(SCHEMAS["price_ticks"]).parquet(f"{self.store}/late_ticks")

    # ------------------------------------------------------------ batches
    def _write_once(self, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write a batch's output unless a committed copy exists.  Files of an
        attempt that stopped before its commit marker are replaced, so a
        replayed batch counts once."""
        if _committed(self.spark, path):
            return
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            on_time = F.col("received_at") < deadline("ts", self.lateness)
            before = self.clock()
            closed = last_final_day(before, self.lateness)
            if closed is not None:
                on_time = on_time & (F.to_date("ts") > F.lit(closed))
            self._write_once(batch.where(on_time).withColumn("date", F.to_date("ts")),
                             self._path("ticks", batch_id), ("date",))
            self._write_once(batch.where(~on_time), self._path("late_ticks", batch_id))
            seen = batch.agg(F.max("received_at")).first()[0]
            after = max([c for c in (before, seen) if c is not None], default=None)
            lo, hi = closed, last_final_day(after, self.lateness)
            if hi is not None and (lo is None or hi > lo):
                days = F.col("date") <= F.lit(hi)
                if lo is not None:
                    days = days & (F.col("date") > F.lit(lo))
                ticks = self.counted_ticks().where(days).drop("b", "date")
                self._write_once(daily_candles_from_ticks(ticks).select(*CANDLE_COLUMNS),
                                 self._path("candles", batch_id))
            self._write_once(self.spark.createDataFrame([(after,)], "clock timestamp_ntz"),
                             self._path("clock", batch_id))
        finally:
            batch.unpersist()

    def start(self, available_now: bool = True) -> StreamingQuery:
        reader = self.spark.readStream.schema(SCHEMAS["price_ticks"])
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        ticks = reader.parquet(self.source)
        writer = ticks.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_to_end(self) -> None:
        """Consume everything available now and stop."""
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def repair_late_ticks(self, received_since: dt.datetime | None = None) -> DataFrame:
        """Correct the closed days that late ticks belong to and return every repaired day.

        The changes are written as a new version of ``repairs``, which the
        candles are read through, so the store changes at once and other days
        are left alone.  With ``received_since``, only days with a late tick
        received from then on are computed again; earlier repairs of other
        days are kept.
        """
        late = self.late_ticks()
        ticks = self.counted_ticks().select(*late.columns).withColumn("on_time", F.lit(True)).unionByName(
            late.withColumn("on_time", F.lit(False)))
        kept = None
        if received_since is not None:
            days = late.where(F.col("received_at") >= F.lit(received_since)).select("venue", "symbol", F.to_date("ts").alias("date")).distinct()
            ticks = ticks.withColumn("date", F.to_date("ts")).join(days, ["venue", "symbol", "date"], "left_semi").drop("date")
            earlier = self.repairs()
            kept = earlier.join(days, ["venue", "symbol", "date"], "left_anti") if earlier is not None else None
        repairs = candle_changes(ticks, F.col("on_time"))
        return save_and_reload(repairs if kept is None else repairs.unionByName(kept), self.store, "repairs")

    def current_candles(self) -> DataFrame:
        """Final candles plus provisional candles of days still open."""
        final_upto = last_final_day(self.clock(), self.lateness)
        open_ticks = self.counted_ticks()
        if final_upto is not None:
            open_ticks = open_ticks.where(F.col("date") > F.lit(final_upto))
        provisional = daily_candles_from_ticks(open_ticks.drop("b", "date")).select(*CANDLE_COLUMNS)
        return self.final_candles().unionByName(provisional)


def _candle_schema() -> T.StructType:
    return T.StructType([
        T.StructField("venue", T.StringType()), T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
        T.StructField("ticks", T.LongType())])


def counted_by_lateness(ticks: DataFrame, lateness_seconds: int = 6 * 3600) -> DataFrame:
    """Batch form of the lateness rule: the ticks that count."""
    return ticks.where(F.col("received_at") < deadline("ts", lateness_seconds))
