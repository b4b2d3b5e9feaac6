"""Running losses worked by hand. Accounts and prices are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

from tradesight.operators import drawdown


def test_open_trades_are_valued_together_at_each_minute(spark):
    at = lambda day, hour, minute=0, second=0: datetime(2026, 3, day, hour, minute, second)
    bars = spark.createDataFrame([
        ("GOLD", at(10, 8, 58), Decimal(100), Decimal(101)), ("GOLD", at(10, 9, 1), Decimal(90), Decimal(95)),
        ("OIL", at(10, 8, 59), Decimal(50), Decimal(52)), ("OIL", at(10, 9, 2), Decimal(60), Decimal(61)),
    ], "symbol string, bar_time timestamp_ntz, low decimal(18,5), high decimal(18,5)")
    specs = spark.createDataFrame([("gold", "GOLD", Decimal(10)), ("oil", "OIL", Decimal(1))], "symbol string, bar_symbol string, lot_value decimal(18,2)")
    trades = spark.createDataFrame([
        (1, 7, "gold", 0, Decimal(1), at(10, 8, 57, 30), at(10, 9, 1), Decimal(101)),  # -10, -10, then -110 at 09:01
        (2, 7, "oil", 1, Decimal(2), at(10, 8, 59), at(10, 9, 2), Decimal(55)),  # +6 from 08:59 on, -12 at 09:02
        (3, 8, "oil", 0, Decimal(1), at(10, 9, 0), at(10, 9, 1, 59), Decimal(55)),  # closed before its first bar
        (4, 9, "oil", 0, Decimal(1), at(10, 9, 2), at(12, 9, 2), Decimal(55)),  # never shows a loss
    ], "ticket long, login long, symbol string, cmd int, lots decimal(18,2), open_time timestamp_ntz, close_time timestamp_ntz, open_price decimal(18,5)")
    found = {(r.business_day, r.login): (r.worst_loss, r.max_open_trades) for r in drawdown.worst_running_loss(trades, bars, specs).collect()}
    assert found == {(date(2026, 3, 9), 7): (Decimal(10), 2), (date(2026, 3, 10), 7): (Decimal(104), 2), (date(2026, 3, 10), 9): (Decimal(0), 1)}
