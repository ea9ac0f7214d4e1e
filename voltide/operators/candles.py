"""Tick clean-up and resampling to OHLCV candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltide.operators.series import SERIES_KEYS, order_key, pick_by, positive

MS_PER_DAY = 86_400_000


def day_of_epoch_ms(ms: Column) -> Column:
    """UTC calendar day of an epoch-milliseconds value (any session zone)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def counted_ticks(ticks: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One version per tick, with unusable prices removed.

    Ticks sharing ``(keys, ts)`` are versions of one trade; the one received
    last (then the larger ``tick_id``) counts.  Re-sent copies share every
    column, so they collapse in the same aggregation.  A tick whose counted
    version has a NULL, NaN or non-positive price is dropped.  The grouping
    is partially aggregated before the exchange.
    """
    newest = order_key(F.col("received_at"), F.col("tick_id"))
    latest = ticks.groupBy(*keys, "ts").agg(
        F.max_by("tick_id", newest).alias("tick_id"),
        F.max_by("price", newest).alias("price"),
        F.max_by("volume", newest).alias("volume"),
        F.max("received_at").alias("received_at"))
    return latest.where(positive(F.col("price")))


def resample_ohlcv(ticks: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "ts",
                   price: str = "price", volume: str = "volume", tiebreak: str = "tick_id",
                   bucket: Column | None = None, bucket_name: str = "date") -> DataFrame:
    """First, highest, lowest and last price and summed volume per bucket.

    The bucket is the UTC day of ``time`` unless given.  Open and close are
    ordered by the true time plus ``tiebreak`` (smaller opens, larger
    closes).  Volume is the sum of non-null values (NULL if none); ``ticks``
    counts rows.  Empty buckets do not appear.  All aggregates are
    partial-aggregated on the map side, so a hot series costs one small row
    per map task and bucket.
    """
    b = bucket if bucket is not None else F.to_date(F.col(time))
    is_ts = isinstance(ticks.schema[time].dataType, (T.TimestampType, T.TimestampNTZType))
    order = order_key(F.col(time), F.col(tiebreak), time_is_timestamp=is_ts)
    return ticks.groupBy(*keys, b.alias(bucket_name)).agg(
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.sum(volume).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    )


def daily_candles_from_ticks(ticks: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Daily candles of the counted ticks."""
    return resample_ohlcv(counted_ticks(ticks, keys), keys)


def candle_changes(ticks: DataFrame, counted: Column, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """How daily candles made from the ``counted`` ticks change once all ticks count.

    A day is listed when its two candles are made from different sets of
    ticks, even if their prices agree.  ``change`` is ``new``, ``revised`` or
    ``removed`` (a late revision can void a day's only price).  The values are
    those of the new candle, null if removed; ``old_close`` and ``old_ticks``
    are those of the old one, null if new.  Sets are compared by their size
    and the sum of their ids' hashes, so neither order nor re-sent copies
    matter.  Only days with an uncounted tick are computed, each once for
    both candles.
    """
    ticks = ticks.withColumn("_counted", counted).withColumn("_day", F.to_date("ts"))
    late_days = ticks.where(~F.col("_counted")).select(*keys, "_day").distinct()
    newest = order_key(F.col("received_at"), F.col("tick_id"))
    sides = {"old": F.when(F.col("_counted"), newest), "new": newest}
    versions = ticks.join(late_days, [*keys, "_day"], "left_semi").groupBy(*keys, "_day", "ts").agg(*[
        F.max_by(c, order).alias(f"{side}_{c}") for side, order in sides.items() for c in ("tick_id", "price", "volume")])

    def candle(side: str) -> list[Column]:
        price, tick_id = F.col(f"{side}_price"), F.col(f"{side}_tick_id")
        usable = positive(price)
        order = F.when(usable, order_key(F.col("ts"), tick_id))
        return [F.min_by(price, order).alias(f"{side}_open"), F.max(F.when(usable, price)).alias(f"{side}_high"),
                F.min(F.when(usable, price)).alias(f"{side}_low"), F.max_by(price, order).alias(f"{side}_close"),
                F.sum(F.when(usable, F.col(f"{side}_volume"))).alias(f"{side}_volume"),
                F.count_if(usable).alias(f"{side}_ticks"),
                F.coalesce(F.sum(F.when(usable, F.xxhash64(tick_id).cast("decimal(38,0)"))), F.lit(0)).alias(f"{side}_ids")]

    days = versions.groupBy(*keys, F.col("_day").alias("date")).agg(*candle("old"), *candle("new"))
    change = F.when(F.col("old_ticks") == 0, "new").when(F.col("new_ticks") == 0, "removed").otherwise("revised")

    def unless_empty(name: str, side: str) -> Column:
        return F.when(F.col(f"{side}_ticks") > 0, F.col(f"{side}_{name}"))

    return days.where("old_ticks != new_ticks or old_ids != new_ids").select(
        *keys, "date", change.alias("change"),
        *[unless_empty(c, "new").alias(c) for c in ("open", "high", "low", "close", "volume", "ticks")],
        unless_empty("close", "old").alias("old_close"), unless_empty("ticks", "old").alias("old_ticks"))


def candle_elements(pages: DataFrame) -> DataFrame:
    """Explode ``[epoch_ms, open, high, low, close, volume]`` candle pages.

    Returns every element with its page, position and a ``malformed`` flag
    (not exactly six values, or no usable epoch).
    """
    el = pages.select("*", F.posexplode("candles").alias("pos", "el")).drop("candles")
    ms = F.col("el")[0]
    bad = F.col("el").isNull() | (F.size("el") != 6) | ms.isNull() | F.isnan(ms)
    return el.withColumn("malformed", F.coalesce(bad, F.lit(True)))


def candles_from_pages(pages: DataFrame, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Well-formed candles of the pages and the quarantined elements.

    Candles carry ``venue, symbol, quote, date, timeframe, OHLCV, page_id,
    fetched_at`` and the page columns named in ``carry``; quarantined rows
    carry ``page_id, pos, reason``.
    """
    el = candle_elements(pages)
    good = el.where(~F.col("malformed")).select(
        "venue",
        F.substring_index("pair", "/", 1).alias("symbol"),
        F.substring_index("pair", "/", -1).alias("quote"),
        day_of_epoch_ms(F.col("el")[0]).alias("date"),
        "timeframe",
        F.col("el")[1].alias("open"), F.col("el")[2].alias("high"), F.col("el")[3].alias("low"),
        F.col("el")[4].alias("close"), F.col("el")[5].alias("volume"),
        "page_id", "fetched_at", *carry,
    )
    bad = el.where(F.col("malformed")).select(
        "page_id", "pos",
        F.when(F.col("el").isNull(), "null_element")
        .when(F.size("el") != 6, "wrong_length")
        .otherwise("no_epoch").alias("reason"))
    return good, bad


def newest_fetch_per_day(candles: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> DataFrame:
    """One candle per series and day: the page fetched last wins, then the
    larger ``page_id``; a candle is never merged from several pages."""
    cols = [c for c in candles.columns if c not in (*keys, time)]
    newest = order_key(F.col("fetched_at"), F.col("page_id"))
    return pick_by(candles, [*keys, time], cols, newest).select(*keys, time, *cols)
