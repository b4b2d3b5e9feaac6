"""Side results of the statement check, worked by hand. Accounts and amounts are made up for the tests."""

from decimal import Decimal

import pytest

from tradesight.operators import scalping


def test_profit_slices_and_captions(spark):
    schema = "path string, symbol string, side string, profit decimal(18,2), volume decimal(18,2)"
    rows = [("p", "X", "buy", Decimal("1234.50"), Decimal(1)), ("p", "X", "sell", Decimal("-411.50"), Decimal(1)),
            ("p", None, "buy", Decimal(0), Decimal(1)), ("p", "Y", "sell", Decimal("-3.00"), Decimal(1))]
    got = {r.caption: r for r in scalping.profit_share_slices(scalping.side_stats(spark.createDataFrame(rows, schema), ["path"])).collect()}
    x, y, empty = got["X"], got["Y"], got[""]
    assert (x.long_slice, x.short_slice, x.no_data) == (pytest.approx(0.75), pytest.approx(0.25), False)
    assert (x.long_label, x.short_label) == ("Long 75.0% (1234.50)", "Short 25.0% (-411.50)")
    assert (y.long_slice, y.short_slice, y.short_label) == (0.0, 1.0, "Short 100.0% (-3.00)")
    assert (empty.symbol, empty.no_data, empty.long_label) == (None, True, "Long 0.0% (0.00)")
