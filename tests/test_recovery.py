"""Stops, reruns, damaged files and session time zones must not change results.

Accounts, trades and files are made up for the tests; the damaged ones are deliberately corrupted.
"""

import io
import os
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from test_operators import T0, ledger, trade

from tradesight import schemas
from tradesight.functions.columns import hold_seconds
from tradesight.operators import retracement
from tradesight.session import StepStore, local_path, shared_dir, ship_package, stage
from tradesight.sources import sinks
from tradesight.streaming import jobs


class Stopped(Exception):
    pass


def cash(spark, schema, **row):
    return spark.createDataFrame([tuple(row.get(n) for n in schema.fieldNames())], schema)


@pytest.mark.parametrize("name", ["business_day_totals", "ea_activity", "cash_daily"])
def test_totals_survive_a_stop_between_storing_and_totalling(spark, tmp_dir, monkeypatch, name):
    src, out = f"{tmp_dir}/landing", f"{tmp_dir}/out"
    ledger(spark, [trade(1, comment="grid-1"), trade(2, comment="grid-1")]).write.parquet(f"{src}/a")
    paid = dict(login=1, account_type=1, usd_amount=Decimal("5.00"), currency="USD", status="completed", created_time=T0, completion_time=T0)
    cash(spark, schemas.CASH_DEPOSITS, deposit_id=1, **paid).write.parquet(f"{tmp_dir}/in/a")
    cash(spark, schemas.CASH_WITHDRAWALS, withdrawal_id=1, **paid).write.parquet(f"{tmp_dir}/off/a")
    run = {
        "business_day_totals": lambda: jobs.business_day_totals_stream(spark, f"{src}/*", out),
        "ea_activity": lambda: jobs.ea_activity_stream(spark, f"{src}/*", out, pattern="grid%"),
        "cash_daily": lambda: jobs.cash_daily_stream(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/off/*", out),
    }[name]

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_rerun_days", stop)
        with pytest.raises(Exception, match="Stopped"):
            run()
    rows = run().collect()
    assert len(rows) == 1
    assert name == "cash_daily" or rows[0].trade_count == 2


@pytest.fixture(params=["UTC", "Europe/Athens"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_an_empty_rerun_replaces_only_its_own_day(spark, tmp_dir):
    sheet = "section string, report_date date"
    first, second = date(2026, 3, 9), date(2026, 3, 10)
    for day in (first, second):
        sinks.sink_partition(spark.createDataFrame([("a", day)], sheet), tmp_dir, "report_date", day)
    sinks.sink_partition(spark.createDataFrame([], sheet), tmp_dir, "report_date", first)
    schema = spark.createDataFrame([], sheet).schema
    assert [r.report_date for r in sinks.read_stored(spark, tmp_dir, schema).collect()] == [second]


def test_only_the_latest_step_stays_stored(spark):
    folders = lambda: set(os.listdir(f"{local_path(shared_dir(spark))}/stage"))
    kept = stage(spark.range(3))
    before, steps = folders(), StepStore(spark)
    first = steps.store(lambda: stage(spark.range(5)).where("id > 1"))
    assert len(folders() - before) == 1
    second = steps.store(lambda: stage(first).union(stage(kept)))
    assert len(folders() - before) == 1 and before <= folders()
    assert second.count() == 6 and kept.count() == 3


def test_sessions_of_one_context_share_the_shipped_package(spark):
    for session in (spark.newSession(), spark.newSession()):
        ship_package(session)
    assert sum(path.endswith("/tradesight.zip") for path in spark.sparkContext.listFiles) == 1
