"""Parsers for the landed feeds: chart pages, sentiment readings, search
interest shards and scoring requests.

Each parser returns clean rows and, where a feed can carry unreadable
records, a quarantine with the reason, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.candles import day_of_epoch_ms, resample_ohlcv
from voltide.operators.series import order_key, pick_by, positive

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_iso_date(c: Column) -> Column:
    """A ``YYYY-MM-DD`` string naming a real calendar day, else NULL."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


# ---------------------------------------------------------------- chart pages

def chart_ticks(pages: DataFrame) -> DataFrame:
    """Ticks ``(coin, vs_currency, ms, price, volume)`` of chart pages.

    A tick is an epoch present in both the price and the volume array of a
    page.  When pages overlap, the page fetched last (then the larger
    ``page_id``) supplies the tick; ticks whose price is then NULL, NaN or
    not positive are dropped.
    """
    def points(arr: str, value: str) -> DataFrame:
        p = pages.select("page_id", "coin", "vs_currency", "fetched_at", F.explode(arr).alias("e"))
        return p.where(F.col("e").isNotNull() & (F.size("e") == 2) & F.col("e")[0].isNotNull()).select(
            "page_id", "coin", "vs_currency", "fetched_at",
            F.col("e")[0].cast("long").alias("ms"), F.col("e")[1].alias(value))

    prices = points("prices", "price")
    volumes = points("total_volumes", "volume").select("page_id", "ms", "volume")
    paired = prices.join(volumes, ["page_id", "ms"], "inner")
    newest = order_key(F.col("fetched_at"), F.col("page_id"))
    winner = pick_by(paired, ["coin", "vs_currency", "ms"], ["price", "volume", "page_id"], newest)
    return winner.where(positive(F.col("price")))


def chart_daily_ohlcv(pages: DataFrame) -> DataFrame:
    """Daily OHLCV per coin from chart pages."""
    ticks = chart_ticks(pages)
    return resample_ohlcv(ticks, ["coin", "vs_currency"], time="ms", tiebreak="page_id",
                          bucket=day_of_epoch_ms(F.col("ms")))


# ------------------------------------------------------------------ sentiment

def parse_sentiment(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable readings with their UTC day, and the quarantine.

    ``value`` must be a decimal number after trimming; ``timestamp`` must be
    whole epoch seconds.  Re-delivered readings (same ``reading_id``) count
    once.
    """
    once = feed.dropDuplicates(["reading_id"])
    value = strip_ws(F.col("value"))
    stamp = strip_ws(F.col("timestamp"))
    number = F.when(value.rlike(DECIMAL), value.try_cast("double"))
    # A day must lie in the years 1 to 9999; longer numbers are no time stamps.
    day = F.floor(F.when(stamp.rlike(INTEGER), stamp.try_cast("long")) / 86400)
    good_value, good_stamp = number.isNotNull(), F.coalesce(day.between(-719162, 2932896), F.lit(False))
    parsed = once.select(
        "*",
        number.alias("value_num"),
        F.when(good_stamp, F.date_from_unix_date(day.cast("int"))).alias("date"),
        F.when(~good_value, "bad_value").when(~good_stamp, "bad_timestamp").alias("reason"),
    )
    good = parsed.where(F.col("reason").isNull()).select(
        "reading_id", "index_name", "date", F.col("value_num").alias("value"), "value_classification", "fetched_at")
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "reading_id", "index_name", "value", "timestamp", "reason")
    return good, bad


def daily_sentiment(readings: DataFrame) -> DataFrame:
    """One reading per index and day: latest fetched, then larger id."""
    newest = order_key(F.col("fetched_at"), F.col("reading_id"))
    return pick_by(readings, ["index_name", "date"], ["value", "value_classification", "reading_id"], newest)


def sentiment_series(feed: DataFrame, index_name: str = "crypto_fear_greed") -> DataFrame:
    """``(date, fg_index)`` of one index, one row per day."""
    good, _ = parse_sentiment(feed.where(F.col("index_name") == index_name))
    return daily_sentiment(good).select("date", F.col("value").alias("fg_index"))


# ------------------------------------------------------------ search interest

def trend_points(lines: DataFrame) -> DataFrame:
    """Data lines ``YYYY-MM-DD,value`` of export shards.

    A leading byte-order mark and trailing carriage returns or white space
    are removed; titles, blanks and headers in any language are skipped.
    ``'<1'`` counts as 0.  Returns ``keyword, date, interest, shard, year,
    half, line_no``.
    """
    text = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), r"[\s\r]+$", "")
    m = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}),(<1|[0-9]+)$"
    shard = r"([0-9]{4})_([12])\.csv$"
    data = lines.select(
        "file_name", "line_no",
        F.regexp_extract(text, m, 1).alias("d"),
        F.regexp_extract(text, m, 2).alias("v"),
    ).where(F.col("d") != "")
    return data.select(
        F.substring_index("file_name", "/", 1).alias("keyword"),
        F.try_to_date("d", "yyyy-MM-dd").alias("date"),
        F.when(F.col("v") == "<1", F.lit(0)).otherwise(F.col("v").try_cast("long")).alias("interest"),
        F.col("file_name").alias("shard"),
        F.regexp_extract("file_name", shard, 1).cast("int").alias("year"),
        F.regexp_extract("file_name", shard, 2).cast("int").alias("half"),
        "line_no",
    ).where(F.col("date").isNotNull() & F.col("interest").isNotNull())


def daily_trend(lines: DataFrame) -> DataFrame:
    """One value per keyword and day; the earliest shard wins overlaps.
    Shards are not rescaled against each other."""
    pts = trend_points(lines)
    # A keyword's shards are named by year and half, so (year, half, line)
    # orders its rows uniquely.
    earliest = (F.col("year").cast("long") * 10 + F.col("half")) * F.lit(10 ** 10) + F.col("line_no")
    return pick_by(pts, ["keyword", "date"], ["interest", "shard"], earliest, largest=False)


def rescaled_trend(lines: DataFrame) -> DataFrame:
    """One comparable search-interest series per keyword from half-year shards, each scaled to 100 on its own.

    A shard is rescaled by the ratio of sums on the days that it shares with
    the shard just before it, so its factor is the product of the ratios up
    to it.  Where shards share no day, or only zeros, a new chain starts:
    values compare only within one ``anchor``, the chain's first shard.  On
    shared days the earliest shard wins.  Returns ``keyword, date, interest,
    shard, anchor``.
    """
    order = F.col("year") * 10 + F.col("half")
    points = pick_by(trend_points(lines).withColumn("order", order), ["keyword", "order", "date"], ["interest", "shard"],
                     F.col("line_no"), largest=False)
    # A keyword has two shards a year, so its shards are few.
    by_order = Window.partitionBy("keyword").orderBy("order")
    shards = points.groupBy("keyword", "order").agg(F.min("shard").alias("shard")).withColumn("earlier", F.lag("order").over(by_order))
    before = points.select("keyword", F.col("order").alias("earlier"), "date", F.col("interest").alias("earlier_interest"))
    overlaps = (points.join(shards.select("keyword", "order", "earlier"), ["keyword", "order"])
                .join(before, ["keyword", "earlier", "date"]).groupBy("keyword", "order")
                .agg(F.sum("earlier_interest").alias("a"), F.sum("interest").alias("b")))
    ratio = F.when((F.col("a") > 0) & (F.col("b") > 0), F.col("a") / F.col("b"))
    chained = (shards.join(overlaps, ["keyword", "order"], "left").withColumn("ratio", ratio)
               .withColumn("chain", F.count_if(F.col("ratio").isNull()).over(by_order)))
    in_chain = Window.partitionBy("keyword", "chain").orderBy("order")
    factors = chained.select("keyword", "order", F.product(F.coalesce("ratio", F.lit(1.0))).over(in_chain).alias("factor"),
                             F.first("shard").over(in_chain).alias("anchor"))
    first = pick_by(points, ["keyword", "date"], ["interest", "shard", "order"], F.col("order"), largest=False)
    return first.join(factors, ["keyword", "order"]).select(
        "keyword", "date", (F.col("interest") * F.col("factor")).alias("interest"), "shard", "anchor")


def trend_keyword(search_term: Column) -> Column:
    """Folder name of a search term: lower case, spaces as ``-``."""
    return F.regexp_replace(F.lower(search_term), " ", "-")


def asset_trend(lines: DataFrame, assets: DataFrame) -> DataFrame:
    """``(symbol, date, trend)``: each asset's daily search interest.

    ``assets`` is the fixed reference list (a few hundred rows), small
    enough to broadcast."""
    kw = assets.select("symbol", trend_keyword(F.col("search_term")).alias("keyword"))
    return daily_trend(lines).join(F.broadcast(kw), "keyword").select(
        "symbol", "date", F.col("interest").alias("trend"))


# ------------------------------------------------------------------- requests

def validate_requests(requests: DataFrame) -> DataFrame:
    """Normalise symbols, parse dates and flag retries.

    ``reason`` is ``missing_date`` (NULL as_of), ``bad_date`` (anything but
    a real ``YYYY-MM-DD`` day) or ``retry`` (an earlier request, by
    ``requested_at`` then ``request_id``, asked for the same venue, symbol
    and day); accepted requests have no reason.
    """
    norm = requests.select(
        "request_id", "venue", F.upper(strip_ws(F.col("symbol"))).alias("symbol_norm"),
        "as_of", parse_iso_date(F.col("as_of")).alias("as_of_date"), "requested_at", "client")
    norm = norm.withColumn("_order", order_key(F.col("requested_at"), F.col("request_id")))
    first = norm.where(F.col("as_of_date").isNotNull()).groupBy("venue", "symbol_norm", "as_of_date").agg(
        F.min("_order").alias("_first"))
    flagged = norm.join(first, ["venue", "symbol_norm", "as_of_date"], "left")
    reason = (
        F.when(F.col("as_of").isNull(), "missing_date")
        .when(F.col("as_of_date").isNull(), "bad_date")
        .when(F.col("_first") != F.col("_order"), "retry")
    )
    return flagged.select(
        "request_id", "venue", "symbol_norm", "as_of_date",
        reason.isNull().alias("accepted"), reason.alias("reason"), "requested_at", "client")


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests: ``request_id, venue, symbol, as_of_date``."""
    v = validate_requests(requests)
    return v.where("accepted").select("request_id", "venue", F.col("symbol_norm").alias("symbol"), "as_of_date")


def iso_requests(requests: DataFrame) -> DataFrame:
    """Requests with a valid ISO day, retries included:
    ``request_id, venue, symbol, as_of_date``."""
    return requests.select(
        "request_id", "venue", F.upper(strip_ws(F.col("symbol"))).alias("symbol"),
        parse_iso_date(F.col("as_of")).alias("as_of_date"),
    ).where(F.col("as_of_date").isNotNull())
