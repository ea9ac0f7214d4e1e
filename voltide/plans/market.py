"""Ingest and alignment jobs over the landed market feeds: candle and chart
pages, ticks, sentiment, search interest and scoring requests."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from voltide.operators import align, regimes, splits
from voltide.operators.candles import candles_from_pages, counted_ticks, daily_candles_from_ticks, \
    newest_fetch_per_day
from voltide.operators.features import FEATURE_TABLE_NUMERIC, training_features
from voltide.operators.scaling import fit_scaler
from voltide.operators.series import SERIES_KEYS, distinct_rows, positive
from voltide.operators.volatility import ewma_std, log_return
from voltide.session import materialize
from voltide.sources import feeds
from voltide.sources.artifacts import publish_release, save_artifact
from voltide.sources.store import default_store, read_version, save_and_reload, write_version
from voltide.sources.tables import read_table

log = logging.getLogger(__name__)

OHLCV = ("open", "high", "low", "close", "volume")


def _store(spark: SparkSession, store: str | None) -> str:
    return store if store else default_store(spark)


# ------------------------------------------------------------------- candles

def source_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles of the exchange pages, newest fetch per series and day."""
    good, _ = candles_from_pages(read_table(spark, root, "candle_pages"))
    return newest_fetch_per_day(good)


def candle_store_from_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the daily candle store from landed exchange pages.

    Malformed candle elements are quarantined with their page; the store is
    written as a new version partitioned by venue and returned as read back.
    """
    store = _store(spark, store)
    good, bad = candles_from_pages(read_table(spark, root, "candle_pages"))
    write_version(bad, store, "candle_quarantine")
    candles = newest_fetch_per_day(good).select(
        "venue", "symbol", "quote", "date", "timeframe", *OHLCV, "page_id")
    return save_and_reload(candles, store, "candle_store", partition_by=["venue"])


def append_distinct_candles(spark: SparkSession, root: str, cut: dt.datetime | str | None = None) -> DataFrame:
    """Merge a fresh pull into the stored candles, one row per series and day.

    Pages fetched before ``cut`` (default: the median fetch time) are the
    stored candles, the others the fresh pull; a fresh candle replaces a
    stored one for the same day, and within one side the newest fetch wins.
    """
    pages = read_table(spark, root, "candle_pages")
    fetched_us = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    if cut is None:
        median_us = pages.select(F.percentile(fetched_us, 0.5)).first()[0]
        is_new = fetched_us >= F.lit(median_us)
    else:
        is_new = F.col("fetched_at") >= F.lit(str(cut)).cast("timestamp_ntz")
    good, _ = candles_from_pages(pages.withColumn("from_new", F.coalesce(is_new, F.lit(False))), carry=["from_new"])
    top = good.groupBy("venue", "symbol", "date").agg(
        F.max_by(F.struct(*OHLCV, "from_new"), F.struct("from_new", "fetched_at", "page_id")).alias("c"))
    return top.select("venue", "symbol", "date", *[F.col(f"c.{c}").alias(c) for c in OHLCV], "c.from_new")


def chart_pages_daily_ohlcv(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily OHLCV per coin from 90-day chart pages; the candles are written."""
    daily = feeds.chart_daily_ohlcv(read_table(spark, root, "chart_pages")).select(
        "coin", "vs_currency", "date", *OHLCV, "ticks")
    return save_and_reload(daily, _store(spark, store), "chart_daily_candles")


def tick_daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles per venue and symbol from the cleaned tick feed."""
    return daily_candles_from_ticks(read_table(spark, root, "price_ticks")).select(
        *SERIES_KEYS, "date", *OHLCV, "ticks")


def tick_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles, log returns and span-5 EWMA volatility from the ticks."""
    candles = daily_candles_from_ticks(read_table(spark, root, "price_ticks")).select(
        *SERIES_KEYS, "date", "close")
    with_ret = candles.withColumn("log_return", log_return())
    return ewma_std(with_ret, "log_return").select(*SERIES_KEYS, "date", "close", "log_return", "volatility")


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_tick_price_quantiles(spark: SparkSession, root: str, quantiles: tuple[float, ...] = QUANTILES,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per series over all counted ticks.

    ``percentile_approx`` keeps a mergeable sketch per series, so a hot
    series costs a bounded sketch per task; rank error is ``n / accuracy``.
    """
    ticks = counted_ticks(read_table(spark, root, "price_ticks"))
    agg = ticks.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(quantiles), accuracy).alias("vals"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(*SERIES_KEYS, "n", F.arrays_zip(qs.alias("q"), F.col("vals").alias("value")).alias("z")) \
        .select(*SERIES_KEYS, F.inline("z"), "n").select(*SERIES_KEYS, "q", "n", "value")


# ----------------------------------------------------------------- sentiment

def sentiment_feed_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean daily series per sentiment index; unreadable rows quarantined."""
    store = _store(spark, store)
    good, bad = feeds.parse_sentiment(read_table(spark, root, "sentiment_feed"))
    write_version(bad, store, "sentiment_quarantine")
    daily = feeds.daily_sentiment(good).select("index_name", "date", "value", "value_classification", "reading_id")
    return save_and_reload(daily, store, "sentiment_daily")


def trend_shards_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One daily search-interest series per keyword from the export shards."""
    daily = feeds.daily_trend(read_table(spark, root, "trend_lines")).select("keyword", "date", "interest", "shard")
    return save_and_reload(daily, _store(spark, store), "trend_daily")


def panel_trend_rescale(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Search interest per keyword on one scale across the export shards; the table is written."""
    return save_and_reload(feeds.rescaled_trend(read_table(spark, root, "trend_lines")), _store(spark, store), "trend_rescaled")


def asof_sentiment_join(spark: SparkSession, root: str, index_name: str = "crypto_fear_greed") -> DataFrame:
    """Each tick day of each series with the latest reading on or before it."""
    ticks = read_table(spark, root, "price_ticks")
    days = ticks.select(*SERIES_KEYS, F.to_date("ts").alias("date")).distinct()
    sent = feeds.sentiment_series(read_table(spark, root, "sentiment_feed"), index_name)
    joined = align.asof_join_daily(days, sent, ["fg_index"], keys=(), matched_time="fg_date")
    return joined.select(*SERIES_KEYS, "date", "fg_index", "fg_date")


# ------------------------------------------------------------------ requests

def score_request_validation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Accepted requests and a quarantine with reasons, written as two partitions of one table."""
    store = _store(spark, store)
    checked = feeds.validate_requests(read_table(spark, root, "score_requests")).select(
        "request_id", "venue", "symbol_norm", "as_of_date", "accepted", "reason")
    return save_and_reload(checked, store, "request_validation", partition_by=["accepted"])


def trend_for_request_date(spark: SparkSession, root: str) -> DataFrame:
    """Search interest of each request's asset on exactly its as-of day, else 0."""
    reqs = feeds.iso_requests(read_table(spark, root, "score_requests"))
    assets = read_table(spark, root, "assets").select(
        "symbol", feeds.trend_keyword(F.col("search_term")).alias("keyword"))
    trend = feeds.daily_trend(read_table(spark, root, "trend_lines")).select(
        "keyword", F.col("date").alias("as_of_date"), F.col("interest").alias("trend"))
    with_kw = reqs.join(F.broadcast(assets), "symbol", "left")
    out = with_kw.join(trend, ["keyword", "as_of_date"], "left")
    return out.select("request_id", "as_of_date", F.coalesce("trend", F.lit(0)).cast("long").alias("trend"))


# ---------------------------------------------------------------- the panel

def _merged_panel(spark: SparkSession, root: str, cond, carry_sentiment: bool = False) -> tuple[DataFrame, dict[str, Observation]]:
    """Candles joined with sentiment and search interest, and observations that count each source while the panel is computed."""
    seen = {name: Observation(f"{name} rows") for name in ("candles", "sentiment", "trend")}

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.observe(seen[name], F.count(F.lit(1)).alias("rows"))

    candles = counted("candles", source_candles(spark, root).where(cond).select(*SERIES_KEYS, "date", *OHLCV))
    # Readings of two indices at most one a day; written first, as an as-of join reads them twice.
    sent = materialize(counted("sentiment", feeds.sentiment_series(read_table(spark, root, "sentiment_feed")).where(cond)))
    trend = counted("trend", feeds.asset_trend(read_table(spark, root, "trend_lines"), read_table(spark, root, "assets")).where(cond))
    merged = candles.join(trend, ["symbol", "date"])
    if carry_sentiment:
        merged = align.asof_join_daily(merged, sent, ["fg_index"], matched_time="_read").where(F.col("fg_index").isNotNull())
    else:
        merged = merged.join(sent, "date")
    return merged.select(*SERIES_KEYS, "date", *OHLCV, "trend", "fg_index"), seen


def _stage_counts(spark: SparkSession, seen: dict[str, Observation], panel: DataFrame) -> DataFrame:
    rows = [(name, int(o.get.get("rows") or 0)) for name, o in seen.items()] + [("merged", panel.count())]
    for stage, n in rows:
        log.info("research panel %s rows: %d", stage, n)
    return spark.createDataFrame(rows, "stage string, rows bigint")


def research_panel_merge(spark: SparkSession, root: str, start: dt.date | str | None = None,
                         end: dt.date | str | None = None, store: str | None = None) -> DataFrame:
    """Candles, main sentiment and search interest on the dates all three have.

    Row counts of each source and of the merge are logged and written next
    to the panel.
    """
    store = _store(spark, store)
    merged, seen = _merged_panel(spark, root, align.time_slice_condition("date", start, end))
    panel = save_and_reload(merged, store, "research_panel")
    write_version(_stage_counts(spark, seen, panel), store, "research_panel_counts")
    return panel


def modelling_dataset_build(spark: SparkSession, root: str, k: int = 8, seed: int = 42, store: str | None = None) -> DataFrame:
    """From the landed feeds to a model-ready data set in one run.

    The merged panel (a day without a sentiment reading takes the latest
    earlier one) gives the regimes, features, target and time split.  Row
    counts, the tables before and after scaling (by split), the scalers,
    fitted on train rows, and the regimes are published as one release:
    readers get all of them or the release before.
    """
    store = _store(spark, store)
    merged, seen = _merged_panel(spark, root, F.lit(True), carry_sentiment=True)
    panel_path = write_version(merged, store, "modelling/panel")
    panel = read_version(spark, panel_path, like=merged)
    rows = regimes.regime_rows(panel)
    fitted, marked = regimes.fit_regimes(rows, fit_scaler(rows, regimes.REGIME_COLUMNS), k, seed)
    labelled = splits.chrono_split(training_features(panel)).join(marked.select(*SERIES_KEYS, "date", "cluster"), [*SERIES_KEYS, "date"])
    labelled = labelled.select(*SERIES_KEYS, "date", "split", "cluster", *FEATURE_TABLE_NUMERIC)
    dataset_path = write_version(labelled, store, "modelling/features", partition_by=["split"])
    dataset = read_version(spark, dataset_path, like=labelled)
    scaler = fit_scaler(dataset.where(F.col("split") == "train"), FEATURE_TABLE_NUMERIC)
    publish_release(spark, store, "modelling-dataset", {
        "panel": panel_path, "features": dataset_path,
        "counts": write_version(_stage_counts(spark, seen, panel), store, "modelling/counts"),
        "scaled": write_version(scaler.transform(dataset), store, "modelling/scaled", partition_by=["split"]),
        "scaler": save_artifact(spark, store, "modelling-scaler", json.loads(scaler.to_json())),
        "regimes": save_artifact(spark, store, "modelling-regimes", json.loads(fitted.to_json()))})
    return dataset


def panel_updates(spark: SparkSession, root: str, panel: DataFrame, lookback: int = 6) -> DataFrame:
    """Fresh rows for each stored series from its last stored day minus
    ``lookback`` on: the outer alignment of its candle days and the main
    sentiment days, with search interest as of each candle day."""
    last = panel.groupBy(*SERIES_KEYS).agg(F.max("date").alias("_last"))
    since = F.date_sub(F.col("_last"), lookback)
    candles = source_candles(spark, root).join(last, list(SERIES_KEYS)) \
        .where(F.col("date") >= since).select(*SERIES_KEYS, "date", *OHLCV)
    sent = feeds.sentiment_series(read_table(spark, root, "sentiment_feed"))
    last_reading = sent.agg(F.max("date")).first()[0]
    sent_days = last.select(
        *SERIES_KEYS, F.explode(F.when(since <= F.lit(last_reading), F.sequence(
            since, F.lit(last_reading), F.expr("INTERVAL 1 DAY")))).alias("date")) \
        if last_reading is not None else last.select(*SERIES_KEYS, F.lit(None).cast("date").alias("date")).limit(0)
    days = sent_days.join(sent, "date")
    trend = feeds.asset_trend(read_table(spark, root, "trend_lines"), read_table(spark, root, "assets"))
    candle_trend = align.asof_join_daily(candles, trend, ["trend"], keys=("symbol",), matched_time="_trend_day")
    update = candle_trend.drop("_trend_day").join(days.select(*SERIES_KEYS, "date", "fg_index"),
                                                  [*SERIES_KEYS, "date"], "full_outer")
    return update.select(*SERIES_KEYS, "date", *OHLCV, "fg_index", F.col("trend").cast("long").alias("trend"))


def panel_refresh_upsert(spark: SparkSession, root: str, store: str | None = None, lookback: int = 6) -> DataFrame:
    """Extend the stored panel: fill gaps and add new days, never
    overwriting a stored non-null value; written as a new panel version."""
    panel = distinct_rows(read_table(spark, root, "panel_history"))
    update = panel_updates(spark, root, panel, lookback)
    values = [*OHLCV, "fg_index", "trend"]
    merged = align.combine_first(panel, update, [*SERIES_KEYS, "date"], values, prefer="base")
    return save_and_reload(merged.select(*SERIES_KEYS, "date", *values), _store(spark, store), "panel")


def merge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare every stored panel cell with its candle source, per series."""
    panel = distinct_rows(read_table(spark, root, "panel_history")).select(*SERIES_KEYS, "date", *OHLCV) \
        .withColumn("_p", F.lit(True))
    src = source_candles(spark, root).select(*SERIES_KEYS, "date", *OHLCV).withColumn("_s", F.lit(True))
    j = panel.alias("p").join(src.alias("s"), [*SERIES_KEYS, "date"], "full_outer")
    both = F.col("_p").isNotNull() & F.col("_s").isNotNull()
    diff = sum((~F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}"))).cast("long") for c in OHLCV)
    return j.groupBy(*SERIES_KEYS).agg(
        F.count("_p").alias("panel_rows"),
        F.count("_s").alias("source_rows"),
        F.count_if(both).alias("matched"),
        F.count_if(F.col("_p").isNotNull() & F.col("_s").isNull()).alias("only_panel"),
        F.count_if(F.col("_p").isNull() & F.col("_s").isNotNull()).alias("only_source"),
        F.coalesce(F.sum(F.when(both, diff)), F.lit(0)).cast("long").alias("mismatched_cells"),
    )


def windowed_candle_features(candles: DataFrame, lookback_days: int = 90, key: str = "coin") -> DataFrame:
    """Features of each daily candle as seen from a request on that day,
    using only candles dated within the trailing ``lookback_days``.

    Because the request day is the row's own day, the window restriction is
    a condition on the dates of the lagged rows, so every row is computed
    once with ordinary lags instead of once per request.
    """
    w = Window.partitionBy(key).orderBy("date")
    lo = F.date_sub(F.col("date"), lookback_days - 1)
    close = F.col("close")
    prev_close = F.lag("close").over(w)
    raw_ret = F.when(positive(close) & positive(prev_close), F.ln(close / prev_close))
    staged = candles.withColumn("_ret", raw_ret) \
        .withColumn("_d1", F.lag("date").over(w)).withColumn("_d3", F.lag("date", 3).over(w)) \
        .withColumn("_d5", F.lag("date", 5).over(w))
    frame = w.rowsBetween(-4, 0)
    return staged.select(
        key, "date", "close", "volume",
        F.when(F.col("_d1") >= lo, F.col("_ret")).alias("log_return"),
        (F.col("high") - F.col("low")).alias("hl_spread"),
        (F.col("close") - F.col("open")).alias("co_spread"),
        F.when(F.col("_d3") >= lo, F.col("close") - F.lag("close", 3).over(w)).alias("momentum_3"),
        F.when(F.col("_d1") >= lo, F.col("volume") - F.lag("volume").over(w)).alias("vol_change"),
        F.when((F.col("_d5") >= lo) & (F.count("_ret").over(frame) == 5),
               F.stddev_samp("_ret").over(frame)).alias("rolling_std_5"),
    )


REQUEST_FEATURES = ("close", "volume", "trend", "fg_index", "log_return", "hl_spread", "co_spread",
                    "momentum_3", "vol_change", "rolling_std_5")


def request_feature_rows(spark: SparkSession, root: str, lookback_days: int = 90,
                         vs_currency: str = "usd") -> DataFrame:
    """The feature row each valid request is scored on: its coin's daily
    chart candle on the as-of day with features over the trailing window,
    the latest main sentiment reading and that day's search interest."""
    reqs = feeds.iso_requests(read_table(spark, root, "score_requests"))
    assets = read_table(spark, root, "assets").select(
        "symbol", F.lower("name").alias("coin"), feeds.trend_keyword(F.col("search_term")).alias("keyword"))
    reqs = reqs.join(F.broadcast(assets), "symbol")
    candles = feeds.chart_daily_ohlcv(read_table(spark, root, "chart_pages")).where(
        F.col("vs_currency") == vs_currency)
    feats = windowed_candle_features(candles, lookback_days)
    sent = feeds.sentiment_series(read_table(spark, root, "sentiment_feed"))
    feats = align.asof_join_daily(feats, sent, ["fg_index"], keys=(), matched_time="_fg_date").drop("_fg_date")
    trend = feeds.daily_trend(read_table(spark, root, "trend_lines")).select(
        "keyword", F.col("date").alias("as_of_date"), F.col("interest").alias("trend"))
    rows = reqs.join(feats.withColumnRenamed("date", "as_of_date"), ["coin", "as_of_date"]) \
        .join(trend, ["keyword", "as_of_date"], "left")
    out = rows.select("request_id", "as_of_date", *REQUEST_FEATURES)
    return out.fillna(0, subset=list(REQUEST_FEATURES)).withColumn("trend", F.col("trend").cast("long"))
