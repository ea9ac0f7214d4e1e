"""Explicit schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps jobs independent of whatever a file
footer says and lets Spark push filters and projections to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NESTED_DOUBLES = T.ArrayType(T.ArrayType(T.DoubleType()))

SCHEMAS: dict[str, T.StructType] = {
    "assets": T.StructType([
        T.StructField("asset_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("search_term", T.StringType()),
    ]),
    "price_ticks": T.StructType([
        T.StructField("tick_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "chart_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("coin", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("range_from", T.TimestampNTZType()),
        T.StructField("range_to", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("prices", NESTED_DOUBLES),
        T.StructField("total_volumes", NESTED_DOUBLES),
    ]),
    "candle_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("since_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("candles", NESTED_DOUBLES),
    ]),
    "sentiment_feed": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_classification", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "trend_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "panel_history": T.StructType([
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fg_index", T.DoubleType()),
        T.StructField("trend", T.LongType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("client", T.StringType()),
    ]),
    "served_predictions": T.StructType([
        T.StructField("prediction_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("served_at", T.TimestampNTZType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of one table under a data folder (any Hadoop-FS URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema.

    Tables without a declared schema are read with the schema stored in the
    files.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
