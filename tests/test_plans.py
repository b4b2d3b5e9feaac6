"""Physical-plan checks and round trips of sources and sinks.

Rows and accounts are made up for the tests.
"""

import contextlib
import io
import os
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradesight import schemas
from tradesight.operators import scalping
from tradesight.operators import trades as trade_ops
from tradesight.plans import ingest, strategy, surveillance
from tradesight.sources.tables import months_between_inclusive, scan_monthly_trades


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _path():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_window_filters_reach_the_scan(spark):
    text = plan_text(strategy.ea_trades(spark, _path()))
    assert "PushedFilters: [IsNotNull(close_time), GreaterThanOrEqual(close_time" in text
    assert "synced_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_or_nested_loops_in_ledger_jobs(spark):
    for df in (surveillance.trade_retracement(spark, _path()), surveillance.copy_trading_groups(spark, _path()),
               surveillance.ledger_scalping_verdicts(spark, _path())):
        text = plan_text(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
        assert "PythonUDF" not in text and "MapInPandas" not in text and "BatchEvalPython" not in text


def test_month_storage_is_pruned_and_complete(spark, tmp_dir):
    rows = [(1, 1, datetime(2026, 9, 30, 23, 0)), (2, 1, datetime(2026, 10, 1, 0, 30)), (3, 1, datetime(2026, 11, 1))]
    df = spark.createDataFrame(rows, "ticket long, login long, close_time timestamp_ntz")
    ingest.store_by_month(df, f"{tmp_dir}/t")
    got = scan_monthly_trades(spark, f"{tmp_dir}/t", datetime(2026, 9, 30), datetime(2026, 10, 1, 12))
    assert sorted(r.ticket for r in got.collect()) == [1, 2]
    text = plan_text(got)
    partition_filters = [line for line in text.split("\n") if line.startswith("PartitionFilters")]
    assert partition_filters and "IN (2026-09,2026-10)" in partition_filters[0]
    assert months_between_inclusive(datetime(2026, 12, 30), datetime(2027, 1, 2)) == ["2026-12", "2027-01"]


def test_leaderboard_csv_round_trip(spark, tmp_dir):
    board = strategy.ea_top_lots(spark, _path(), out_dir=tmp_dir)
    back = spark.read.option("header", True).csv(f"{tmp_dir}/ea_top_lots.csv")
    assert back.columns == board.columns
    assert sorted((int(r.rank), int(r.login)) for r in back.collect()) == sorted((r.rank, r.login) for r in board.collect())


def test_ingest_is_idempotent(spark, tmp_dir):
    raw = spark.read.schema(schemas.TRADE_LEDGER).parquet(f"{os.environ['TEST_DATA_DIR']}/odd/trade_ledger.parquet")
    first = ingest.ingest_ledger(spark, raw, f"{tmp_dir}/t", f"{tmp_dir}/q").count()
    again = ingest.ingest_ledger(spark, raw, f"{tmp_dir}/t", f"{tmp_dir}/q")
    assert again.count() == first == again.select("ticket").distinct().count()
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_dir}/q").select("reason").distinct().collect()}
    assert reasons <= {"open_time_missing", "open_after_close"} and reasons


trade_rows = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["EURUSD", "xauusd.cent", "BTC"]), st.sampled_from(["buy", "sell"]),
              st.integers(0, 400), st.integers(-50000, 50000)),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trade_rows, st.integers(1, 5))
def test_verdict_laws_and_partitioning(spark, rows, parts):
    data = [(login, sym, side, hold, Decimal(profit) / 100, Decimal(1)) for login, sym, side, hold, profit in rows]
    df = spark.createDataFrame(data, "login long, symbol string, side string, hold_seconds long, profit decimal(18,2), "
                                     "volume decimal(18,2)")
    a = {tuple(r) for r in scalping.scalping_report(df, ["login"]).collect()}
    b = {tuple(r) for r in scalping.scalping_report(df.repartition(parts), ["login"]).collect()}
    assert a == b
    for r in scalping.scalping_report(df, ["login"]).collect():
        assert r.short_trades_1m <= r.short_trades_2m <= r.total_trades
        assert r.is_scalping == (r.reason != "")
    for r in scalping.side_stats(df, ["login"]).collect():
        assert r.trades_long + r.trades_short == sum(1 for x in data if x[0] == r.login and x[1] == r.symbol)


def test_business_day_totals_ignore_copies(spark):
    raw = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/trade_ledger.parquet")
    once = trade_ops.business_day_totals(raw.dropDuplicates()).orderBy("business_day", "login", "business_group")
    twice = trade_ops.business_day_totals(raw.unionByName(raw)).orderBy("business_day", "login", "business_group")
    assert once.collect() == twice.collect()
    assert twice.where(F.col("trade_count") <= 0).count() == 0


def test_upsert_laws(spark, tmp_dir):
    cols = "ticket long, login long, close_time timestamp_ntz, cmd int, symbol string, std_lots decimal(18,2), " \
           "profit_usd decimal(18,2), synced_at timestamp_ntz"
    t = datetime(2026, 3, 31, 23, 0)
    first = [(1, 7, t, 0, "EURUSD", Decimal("1.00"), Decimal("5.00"), datetime(2026, 4, 1)),
             (2, 7, datetime(2026, 4, 2), 1, "XAUUSD", Decimal("2.00"), Decimal("-1.00"), datetime(2026, 4, 2))]
    later = [(1, 7, t, 0, "EURUSD", Decimal("1.00"), Decimal("6.00"), datetime(2026, 4, 3)),
             (3, 8, datetime(2026, 4, 3), 0, "BTCUSD", Decimal("0.50"), Decimal("2.00"), datetime(2026, 4, 3))]
    a, b = spark.createDataFrame(first, cols), spark.createDataFrame(later, cols)
    ingest.merge_batch(spark, a, f"{tmp_dir}/x")
    ingest.merge_batch(spark, b, f"{tmp_dir}/x")
    once = sorted(tuple(r) for r in ingest.read_merged(spark, f"{tmp_dir}/x").collect())
    ingest.merge_batch(spark, b, f"{tmp_dir}/x")
    assert sorted(tuple(r) for r in ingest.read_merged(spark, f"{tmp_dir}/x").collect()) == once
    ingest.merge_batch(spark, a.unionByName(b), f"{tmp_dir}/y")
    assert sorted(tuple(r) for r in ingest.read_merged(spark, f"{tmp_dir}/y").collect()) == once
    assert {r[0]: r[6] for r in once} == {1: Decimal("6.00"), 2: Decimal("-1.00"), 3: Decimal("2.00")}


def test_upsert_rewrites_only_months_where_a_ticket_comes_again(spark, tmp_dir):
    cols = "ticket long, login long, close_time timestamp_ntz, cmd int, symbol string, std_lots decimal(18,2), " \
           "profit_usd decimal(18,2), synced_at timestamp_ntz"

    def merged(*tickets):
        rows = [(ticket, 7, datetime(2026, month, 5), 0, "EURUSD", Decimal(1), Decimal(profit), datetime(2026, 5, synced)) for ticket, month, profit, synced in tickets]
        ingest.merge_batch(spark, spark.createDataFrame(rows, cols), f"{tmp_dir}/t")
        return {month: {f for f in os.listdir(f"{tmp_dir}/t/close_month=2026-0{month}") if f.endswith(".parquet")} for month in (3, 4)}

    first = merged((1, 3, 10, 1), (2, 4, 20, 1))
    grown = merged((3, 3, 30, 2), (4, 4, 40, 2))
    assert first[3] < grown[3] and first[4] < grown[4]
    changed = merged((1, 3, 11, 3), (3, 3, 31, 1), (5, 4, 50, 3))
    assert not grown[3] & changed[3] and grown[4] < changed[4]
    stored = {r.ticket: int(r.profit_usd) for r in ingest.read_merged(spark, f"{tmp_dir}/t").collect()}
    assert stored == {1: 11, 2: 20, 3: 30, 4: 40, 5: 50}
