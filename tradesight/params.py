"""Report parameters and scalping thresholds, with the defaults of the daily runs.

Every job takes these as keyword arguments; the dataclasses hold the values a
daily run uses unless the caller passes others.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime


@dataclass(frozen=True)
class ScalpingRules:
    """Thresholds of the scalping check.

    short_seconds: a hold below this is a short trade (2 minutes).
    scalp_seconds: a hold below this is a scalp (1 minute).
    count_share: rule A needs at least this share of short trades.
    profit_share: rule A needs at least this share of profit from short trades.
    big_win: a scalp with profit above this is a big win ...
    cent_big_win: ... or above this on a cent account.
    """

    short_seconds: int = 120
    scalp_seconds: int = 60
    count_share: float = 0.2
    profit_share: float = 0.1
    big_win: str = "200.00"
    cent_big_win: str = "20000.00"


@dataclass(frozen=True)
class StrategyWindow:
    """The strategy tracking run: comment pattern, window (both ends included)."""

    pattern: str = "星轨%"
    start: datetime = datetime(2026, 3, 9, 9, 0, 0)
    end: datetime | None = datetime(2026, 3, 23, 9, 0, 0)
    account_type: int = 1
    top_n: int = 30
    login: int = 4900777
    buy_cmd: int = 0


@dataclass(frozen=True)
class DailyWindow:
    """The daily leaderboard run: one 09:00-to-09:00 window, both ends included."""

    start: datetime = datetime(2026, 3, 9, 9, 0, 0)
    end: datetime = datetime(2026, 3, 10, 9, 0, 0)
    min_lots: str = "0.1"
    max_lots: str = "50"
    min_seconds: int = 0
    max_seconds: int = 180
    top_n: int = 10
    report_date: date = date(2026, 3, 10)
    excluded_servers: tuple[str, ...] = ("mt4_live2", "mt5_live3")
    report_top_n: int = 20


@dataclass(frozen=True)
class CohortWindow:
    """The cohort profit-and-loss run: group pattern and recent period (inclusive)."""

    pattern: str = "%HD"
    recent_start: datetime = datetime(2026, 4, 20, 0, 0, 0)
    recent_end: datetime = datetime(2026, 4, 20, 23, 59, 59)


@dataclass(frozen=True)
class MailFilter:
    """Which mails carry the daily account report."""

    subject_keyword: str = "Daily Account Report"
    sender: str = "daily.reports@dealing-desk.example"
    suffixes: tuple[str, ...] = field(default=(".csv",))


@dataclass(frozen=True)
class MonthlyScanWindow:
    start: datetime = datetime(2026, 3, 25, 0, 0, 0)
    end: datetime = datetime(2026, 4, 5, 0, 0, 0)
