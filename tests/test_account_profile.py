"""The account profile against the jobs that it draws on, and the plan of jobs that fold repeated trades."""

from oracle import duck
from test_plans import plan_text

from tradesight.plans import leaderboards, surveillance


def test_repeated_trades_are_folded_without_sorting(spark, sf001):
    for job in (leaderboards.business_day_totals, surveillance.ledger_scalping_verdicts):
        assert "SortAggregate" not in plan_text(job(spark, sf001))
