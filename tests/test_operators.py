"""Edge cases of the operators on small rows built here, with brute-force checks.

Accounts, tickets and amounts are made up for the tests.
"""

import itertools
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tradesight import schemas
from tradesight.operators import cohorts, linking, ranking, retracement
from tradesight.operators import trades as trade_ops
from tradesight.streaming import jobs

T0 = datetime(2026, 3, 9, 9, 0, 0)


def ledger(spark, rows):
    """Rows as dicts over the trade ledger schema; missing columns are null."""
    names = [f.name for f in schemas.TRADE_LEDGER.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.TRADE_LEDGER)


def trade(ticket, login=1, **kw):
    row = dict(ticket=ticket, login=login, open_time=T0, close_time=T0, ticket_time=10, cmd=0, symbol="EURUSD",
               lots=Decimal("1.00"), std_lots=Decimal("1.00"), open_price=Decimal("100"), close_price=Decimal("100"),
               business_group="G1", profit_usd=Decimal("1.00"), comment=None, server="s", synced_at=T0)
    row.update(kw)
    return row


def test_short_hold_bands_are_inclusive(spark):
    rows = [trade(i, std_lots=Decimal(v)) for i, v in enumerate(["0.09", "0.10", "50.00", "50.01"])]
    rows += [trade(10 + i, ticket_time=v) for i, v in enumerate([-1, 0, 180, 181, None])]
    got = trade_ops.short_hold_trades(ledger(spark, rows), T0, T0 + timedelta(days=1)).select("ticket").collect()
    assert sorted(r.ticket for r in got) == [1, 2, 11, 12]


def test_nine_oclock_close_belongs_to_the_later_business_day(spark):
    rows = [trade(1, close_time=T0), trade(2, close_time=T0 - timedelta(seconds=1)), trade(2, close_time=T0 - timedelta(seconds=1))]
    days = trade_ops.business_day_totals(ledger(spark, rows)).collect()
    got = {(str(r.business_day), r.trade_count) for r in days}
    assert got == {("2026-03-09", 1), ("2026-03-08", 1)}
    window = trade_ops.short_hold_trades(ledger(spark, rows), T0 - timedelta(days=1), T0)
    assert window.count() == 2


def test_first_group_keeps_a_null_group_of_the_earliest_row(spark):
    rows = [trade(2, close_time=T0, business_group=None), trade(3, close_time=T0 + timedelta(hours=1), business_group="G2"),
            trade(1, login=2, close_time=T0, business_group="A"), trade(0, login=2, close_time=T0, business_group="B")]
    got = {r.login: (r.business_group, r.n_groups) for r in trade_ops.first_business_group(ledger(spark, rows)).collect()}
    assert got == {1: (None, 1), 2: ("B", 2)}


def test_strategy_name_skips_platform_notes(spark):
    comments = ["  Grid-V2 run 3 ", "[sl]", "so: 50%", "from #123", "copy:99", "WD ref 7", "cancelled", "deposit x",
                "   ", "orbit"]
    df = spark.createDataFrame([(c,) for c in comments], "comment string")
    got = [r[0] for r in df.select(trade_ops.strategy_name(F.col("comment"))).collect()]
    assert got == ["grid-v2", None, None, None, None, None, None, None, None, "orbit"]


def test_top_n_breaks_ties_on_the_key(spark):
    df = spark.createDataFrame([(3, 5.0), (1, 5.0), (2, 7.0), (4, None)], "login long, v double")
    got = ranking.top_n(df, [F.col("v").desc_nulls_last(), F.col("login").asc()], 3).collect()
    assert [(r.login, r.rank) for r in got] == [(2, 1), (1, 2), (3, 3)]


def test_cohort_keeps_inactive_accounts_with_zeros(spark):
    users = spark.createDataFrame([(1, "real\\STD-HD", 1), (2, "real\\STD-hd", 1), (3, "real\\STD-HD ", 1),
                                   (4, "real\\HD-STD", 1), (5, "x-HD", 0)], "login long, group_name string, enable int")
    orders = spark.createDataFrame([
        (10, 1, 0, 150, Decimal("10"), Decimal("-2"), T0),
        (11, 2, 6, 100, Decimal("99"), None, T0),
        (12, 2, None, 100, Decimal("99"), None, T0),
        (13, 1, 7, 0, Decimal("1"), None, datetime(1970, 1, 1)),
    ], "ticket long, login long, cmd int, volume long, profit decimal(18,2), swaps decimal(18,2), close_time timestamp_ntz")
    cohort = cohorts.select_cohort(users, "%HD")
    assert sorted(r.login for r in cohort.collect()) == [1, 2]
    rep = {r.login: r for r in cohorts.cohort_pnl(cohort, orders, T0, T0 + timedelta(days=1)).collect()}
    assert (rep[1].total_lot, rep[1].total_profit, rep[1].net_profit, rep[1].recent_week_net_profit) == (
        Decimal("1.50"), Decimal("11.00"), Decimal("9.00"), Decimal("10.00"))
    assert (rep[2].total_lot, rep[2].total_profit, rep[2].total_swaps, rep[2].recent_week_net_profit) == (0, 0, 0, 0)
    assert [r.login for r in cohorts.inactive_logins(cohort, orders).collect()] == [2]


def test_retracement_hand_case_and_brute_force(spark):
    bars = spark.createDataFrame([
        ("XAU", T0 + timedelta(minutes=1), Decimal("97"), Decimal("100")),
        ("XAU", T0 + timedelta(minutes=2), Decimal("99"), Decimal("101")),
        ("XAU", T0 + timedelta(hours=5), Decimal("90"), Decimal("120")),
    ], "symbol string, bar_time timestamp_ntz, low decimal(18,5), high decimal(18,5)")
    trades = spark.createDataFrame([
        (1, "XAU", 0, T0, T0 + timedelta(minutes=3), Decimal("100")),
        (2, "XAU", 1, T0, T0 + timedelta(minutes=3), Decimal("100")),
        (3, "XAU", 0, T0 + timedelta(minutes=10), T0 + timedelta(minutes=20), Decimal("100")),
    ], "ticket long, symbol string, cmd int, open_time timestamp_ntz, close_time timestamp_ntz, open_price decimal(18,5)")
    got = {r.ticket: (float(r.retracement), r.n_bars) for r in retracement.retracement(trades, bars).collect()}
    assert got == {1: (3.0, 2), 2: (1.0, 2), 3: (0.0, 0)}


def test_retracement_pieces_match_a_plain_range_join(spark):
    rng = random.Random(3)
    start = datetime(2026, 3, 9, 22, 17)
    bar_rows = [("S", start + timedelta(minutes=m), Decimal(rng.randint(50, 99)), Decimal(rng.randint(100, 150)))
                for m in range(0, 4 * 24 * 60) if rng.random() < 0.9]
    bars = spark.createDataFrame(bar_rows, "symbol string, bar_time timestamp_ntz, low decimal(18,5), high decimal(18,5)")
    trade_rows = []
    for t in range(300):
        o = start + timedelta(seconds=rng.randint(-3600, 4 * 24 * 3600))
        c = o + timedelta(seconds=rng.choice([0, 59, 60, 3599, 3600, 7200 + rng.randint(0, 99999), rng.randint(0, 3 * 86400)]))
        trade_rows.append((t, "S", rng.randint(0, 1), o, c, Decimal(100)))
    trades = spark.createDataFrame(trade_rows, "ticket long, symbol string, cmd int, open_time timestamp_ntz, "
                                               "close_time timestamp_ntz, open_price decimal(18,5)")
    got = {r.ticket: (r.n_bars, r.retracement) for r in retracement.retracement(trades, bars).collect()}
    for t, _, cmd, o, c, p in trade_rows:
        inside = [b for b in bar_rows if o <= b[1] <= c]
        want = 0 if not inside else (p - min(b[2] for b in inside) if cmd == 0 else max(b[3] for b in inside) - p)
        assert got[t] == (len(inside), want), t


def test_copy_trading_groups_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for ticket in range(400):
        login = rng.randint(1, 12)
        rows.append((ticket, login, rng.choice(["A", "B"]), rng.randint(0, 1),
                     T0 + timedelta(milliseconds=rng.randint(0, 60_000) * 100)))
    df = spark.createDataFrame(rows, "ticket long, login long, symbol string, cmd int, open_time timestamp_ntz")
    got = {r.login: (r.group_id, r.group_size) for r in linking.copy_trading_groups(df).collect()}
    counts = {}
    for a, b in itertools.combinations(rows, 2):
        if a[1] != b[1] and a[2] == b[2] and a[3] == b[3] and abs((a[4] - b[4]).total_seconds()) <= 2:
            key = tuple(sorted((a[1], b[1])))
            counts[key] = counts.get(key, 0) + 1
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for (a, b), n in counts.items():
        if n >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in parent:
        comps.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in comps.values() for v in m}
    assert got == want


def test_theta_count_is_exact_for_small_groups(spark):
    from tradesight.plans.surveillance import approx_daily_distinct_traders

    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {(r.business_day, r.symbol): r.traders for r in approx_daily_distinct_traders(spark, path).collect()}
    df = spark.read.parquet(f"{path}/trade_ledger.parquet").where("cmd in (0, 1)")
    exact = df.groupBy(F.to_date(F.col("close_time") - F.expr("INTERVAL 9 HOURS")).alias("d"), "symbol").agg(
        F.countDistinct("login").alias("n")).collect()
    assert got == {(r.d, r.symbol): r.n for r in exact}


def test_stream_restart_keeps_each_ticket_once(spark, tmp_dir):
    src, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    first = [trade(1, ticket_time=10, close_time=T0 + timedelta(days=3)), trade(2, ticket_time=5)]
    late = [trade(2, ticket_time=5), trade(3, ticket_time=7, close_time=T0 - timedelta(days=5))]
    ledger(spark, first).coalesce(1).write.parquet(f"{src}/a")
    totals = jobs.business_day_totals_stream(spark, f"{src}/*", out)
    assert totals.count() == 2
    ledger(spark, late).coalesce(1).write.parquet(f"{src}/b")
    totals = {(str(r.business_day), r.trade_count) for r in jobs.business_day_totals_stream(spark, f"{src}/*", out).collect()}
    assert totals == {("2026-03-12", 1), ("2026-03-09", 1), ("2026-03-04", 1)}
    late_days = spark.read.parquet(f"{out}/late_days").collect()
    assert [str(r.business_day) for r in late_days] == ["2026-03-04"]


def test_big_win_alerts_once_across_restarts(spark, tmp_dir):
    src, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    win = trade(1, close_time=T0 + timedelta(seconds=30), profit_usd=Decimal("250"))
    cent = trade(2, symbol="XAUUSD.cent", close_time=T0 + timedelta(seconds=30), profit_usd=Decimal("250"))
    ledger(spark, [win, cent]).write.parquet(f"{src}/a")
    jobs.big_win_alert_stream(spark, f"{src}/*", out)
    ledger(spark, [win]).write.parquet(f"{src}/b")
    alerts = jobs.big_win_alert_stream(spark, f"{src}/*", out).collect()
    assert [(r.ticket, r.hold_seconds) for r in alerts] == [(1, 30)]
