"""Hedging, fast money and crowded joins against plain loops. Accounts and amounts are made up for the tests."""

import itertools
import random
from datetime import datetime, timedelta

import pytest

from test_operators import ledger, trade
from tradesight.streaming import copying

T0 = datetime(2026, 3, 9, 9, 0, 0)


def test_copy_alerts_match_a_plain_loop(spark, tmp_dir):
    """Two batches with a stop in between; the second repeats rows of the first and brings late ones."""
    pick = random.Random(3)
    rows = []
    for ticket in range(500):
        opened = None if ticket % 50 == 0 else T0 + timedelta(seconds=57, milliseconds=pick.randrange(0, 400_000, 500))
        rows.append(trade(ticket, login=pick.randrange(9), symbol=pick.choice("Aa"), cmd=pick.choice([0, 0, 1, 6]), open_time=opened,
                          synced_at=T0 + timedelta(minutes=pick.randrange(300))))
    rows.sort(key=lambda r: r["synced_at"])
    moments = {}
    for a, b in itertools.combinations([r for r in rows if r["open_time"] and r["cmd"] < 2], 2):
        if a["login"] != b["login"] and (a["symbol"], a["cmd"]) == (b["symbol"], b["cmd"]) and abs(a["open_time"] - b["open_time"]) <= timedelta(seconds=2):
            moments.setdefault((min(a["login"], b["login"]), max(a["login"], b["login"])), []).append(max(a["synced_at"], b["synced_at"]))
    want = {(*pair, sorted(m)[4]) for pair, m in moments.items() if len(m) >= 5}
    for i, part in enumerate((rows[:250], rows[200:])):
        ledger(spark, part).write.parquet(f"{tmp_dir}/landing/{i}")
        alerts = copying.copy_alert_stream(spark, f"{tmp_dir}/landing/*", f"{tmp_dir}/out").collect()
    assert 3 < len(want) == len(alerts) and {(r.login_a, r.login_b, r.reached_at) for r in alerts} == want


def test_copy_alerts_count_a_repeated_batch_once(spark, tmp_dir, monkeypatch):
    """The first run stops after storing the four matches of its batch; one more match comes with the second file."""
    def together(tickets):
        return ledger(spark, [trade(2 * n + login, login=login, open_time=T0 + timedelta(minutes=n), synced_at=T0 + timedelta(hours=n)) for n in tickets for login in (0, 1)])

    def stop(*_):
        raise RuntimeError("stopped")

    run = lambda: copying.copy_alert_stream(spark, f"{tmp_dir}/landing/*", f"{tmp_dir}/out").collect()
    together(range(4)).write.parquet(f"{tmp_dir}/landing/0")
    with monkeypatch.context() as patched:
        patched.setattr(copying, "append_new_keys", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert run() == []
    together([4]).write.parquet(f"{tmp_dir}/landing/1")
    assert [(r.login_a, r.login_b, r.reached_at) for r in run()] == [(0, 1, T0 + timedelta(hours=4))]
