"""voltide: volatility analytics for many market series at once, on Spark.

Ticks become candles, candles are aligned with sentiment and search
interest, the panel is audited, and returns, EWMA volatility, regimes and
volatility models are computed with DataFrames, MLlib and Structured
Streaming.  Every operator takes and returns DataFrames; a series is
identified by key columns (``venue``, ``symbol`` by default) and ordered by
a time column.
"""

from voltide.session import build_session, store_root

__all__ = ["build_session", "store_root"]
