"""Cases, hold quantiles, the flag backtest and dated subtotals against plain recomputation."""

import os
from datetime import datetime, timedelta
from decimal import Decimal
from math import ceil

import pytest
from oracle import duck
from pyspark.sql import functions as F

from tradesight.operators import scalping
from tradesight.plans import behaviour, surveillance


def test_flags_use_earlier_trades_only(spark, sf001):
    rows = {r.business_day: r for r in behaviour.scalping_flag_backtest(spark, sf001).collect()}
    holds = surveillance.market_holds(spark, sf001).persist()
    days = sorted(rows)
    assert rows[days[0]].flagged_logins == 0
    for day in (days[5], days[len(days) // 2], days[-1]):
        start = datetime(day.year, day.month, day.day, 9)
        past = scalping.scalping_report(holds.where(F.col("close_time") < F.lit(start)), ["login"], ranked=False)
        flagged = {r.login for r in past.where("is_scalping").select("login").distinct().collect()}
        traded = holds.where((F.col("close_time") >= F.lit(start)) & (F.col("close_time") < F.lit(start + timedelta(days=1)))).collect()
        want = []
        for chosen in (True, False):
            own = [t for t in traded if (t.login in flagged) == chosen]
            want += [len({t.login for t in own}), len(own), sum((t.profit for t in own), Decimal(0))]
        assert tuple(rows[day])[1:] == tuple(want)
