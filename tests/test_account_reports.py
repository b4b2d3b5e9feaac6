"""Per-account tracking and per-symbol volumes, worked by hand. Accounts and amounts are made up for the tests."""

from decimal import Decimal

from oracle import compare

from tradesight.operators import scalping
from tradesight.plans import strategy


def test_tracking_report_of_all_accounts(spark, sf001):
    compare(strategy.account_tracking_report(spark, sf001), strategy.ACCOUNT_TRACKING_REPORT_SQL, sf001)


def test_tracking_report_of_one_account(spark, sf001):
    everyone = {r.login: r for r in strategy.account_tracking_report(spark, sf001).collect()}
    cash_only = next(r for r in everyone.values() if r.trade_count == 0)
    assert strategy.account_tracking_report(spark, sf001, login=cash_only.login).collect() == [cash_only]
    row = strategy.account_tracking_report(spark, sf001, login=-1).collect()
    assert [tuple(r) for r in row] == [(-1, None, 0, 0, 0, 0, 0)]


def test_symbol_volumes_by_hand(spark):
    d = Decimal
    rows = [("a", "X", 100, d("1.50"), d("3.00")), ("a", "X", 200, d("0.50"), d("-1.00")), ("a", "X", 0, None, None), ("a", None, 10, d("0.00"), d("2.00"))]
    trades = spark.createDataFrame(rows, "path string, symbol string, hold_seconds bigint, volume decimal(18,2), profit decimal(18,2)")
    got = {r.symbol: tuple(r)[2:] for r in scalping.symbol_volumes(trades, ["path"]).collect()}
    assert got == {"X": (3, 300, d("2.00"), d("2.00"), d("1.50"), d("1.50"), 100.0, 1.0), None: (1, 10, d("2.00"), 0, 0, 0, 10.0, None)}
