"""The candle stream on a few made-up ticks: late ticks, repairs, and stops at every write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltide.operators.candles import candle_changes, daily_candles_from_ticks
from voltide.sources.tables import SCHEMAS
from voltide.streaming.tick_candles import CANDLE_COLUMNS, TickCandleStream, counted_by_lateness


def at(day, hour, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


def tick(tick_id, ts, price, received, volume=1.0, symbol="AA"):
    return (tick_id, "x", symbol, ts, price, volume, received)


TICKS = [
    tick(1, at(1, 10), 5.0, at(1, 10)), tick(2, at(1, 12), 7.0, at(1, 12)),
    tick(3, at(2, 9), 6.0, at(2, 9)), tick(3, at(2, 9), 6.0, at(2, 9)),
    tick(4, at(2, 9), None, at(4, 9)),                        # voids the only price of day 2, late
    tick(5, at(1, 12), 7.0, at(3, 9)),                        # late revision with the same price
    tick(6, at(3, 9), 8.0, at(3, 9)), tick(7, at(3, 8), 9.0, at(3, 20)),
    tick(8, at(3, 7), 4.0, at(5, 1), symbol="BB"),            # late, the day's only tick
    tick(10, at(6, 9), 3.0, at(6, 9)),
]


@pytest.fixture(scope="module")
def ticks(spark):
    return spark.createDataFrame(TICKS, SCHEMAS["price_ticks"])


def rows(df):
    return sorted(map(tuple, df.select(*CANDLE_COLUMNS).collect()))


def land(ticks, folder, order):
    for k, hours in enumerate(order):
        part = ticks.where(F.col("received_at").between(*[F.lit(h) for h in hours]))
        part.coalesce(1).write.parquet(f"{folder}/{k}")


DAYS = [(at(d, 0), at(d, 23, 59)) for d in range(1, 7)]


def test_changes_lead_from_counted_to_all_ticks(ticks):
    on_time = F.col("received_at") < F.date_add(F.to_date("ts"), 1) + F.expr("interval 6 hours")
    found = {(r.symbol, r.date.day): r for r in candle_changes(ticks, on_time).collect()}
    assert {k: r.change for k, r in found.items()} == {("AA", 1): "revised", ("AA", 2): "removed", ("BB", 3): "new"}
    assert (found["AA", 1].close, found["AA", 1].old_close, found["AA", 1].ticks) == (7.0, 7.0, 2)
    assert (found["AA", 2].close, found["AA", 2].ticks, found["AA", 2].old_ticks) == (None, None, 1)
    assert (found["BB", 3].open, found["BB", 3].old_close, found["BB", 3].old_ticks) == (4.0, None, None)
    assert candle_changes(ticks, F.lit(True)).count() == 0


def test_repaired_store_has_the_candles_of_all_ticks(spark, ticks, tmp_path):
    land(ticks, tmp_path / "in", DAYS)
    stream = TickCandleStream(spark, f"{tmp_path}/in/*", f"{tmp_path}/store", f"{tmp_path}/log", max_files_per_trigger=1)
    stream.run_to_end()
    assert rows(stream.current_candles()) == rows(daily_candles_from_ticks(counted_by_lateness(ticks)))
    assert stream.repair_late_ticks(received_since=at(4, 0)).count() == 2
    assert stream.repair_late_ticks(received_since=at(3, 0)).count() == 3
    assert rows(stream.current_candles()) == rows(daily_candles_from_ticks(ticks))
    assert stream.repair_late_ticks().count() == 3


def test_ticks_for_closed_days_are_late_whenever_they_arrived(spark, ticks, tmp_path):
    """The file of day 1 comes last, after the stream has closed that day."""
    land(ticks, tmp_path / "in", [*DAYS[1:], DAYS[0]])
    stream = TickCandleStream(spark, f"{tmp_path}/in/*", f"{tmp_path}/store", f"{tmp_path}/log", max_files_per_trigger=1)
    stream.run_to_end()
    stream.repair_late_ticks()
    assert rows(stream.current_candles()) == rows(daily_candles_from_ticks(ticks))


@pytest.mark.parametrize("stop_at", range(1, 9))
def test_a_stop_at_any_write_loses_nothing(spark, ticks, tmp_path, monkeypatch, stop_at):
    land(ticks, tmp_path / "in", DAYS)
    write, count = TickCandleStream._write_once, [0]

    def stopping(self, df, path, partition_by=()):
        count[0] += 1
        if count[0] == stop_at:
            # What a writer leaves that is stopped before its commit.
            spark.createDataFrame([(1,)], "x int").write.parquet(f"{path}/_temporary/0")
            raise RuntimeError("stopped for the test")
        write(self, df, path, partition_by)

    monkeypatch.setattr(TickCandleStream, "_write_once", stopping)
    stream = TickCandleStream(spark, f"{tmp_path}/in/*", f"{tmp_path}/store", f"{tmp_path}/log", max_files_per_trigger=2)
    with pytest.raises(Exception, match="stopped for the test"):
        stream.run_to_end()
    stream.run_to_end()
    assert rows(stream.current_candles()) == rows(daily_candles_from_ticks(counted_by_lateness(ticks)))
