"""Live alerts on accounts that open the same trades together.

A stateful step keeps the trades of each symbol, direction and minute, and reports
whenever a new trade matches an earlier one of another login. These matches are
stored batch by batch. Most pairs of logins match once or twice by chance, and there
are far more such pairs than logins, so pairs have no state of their own: those that
a batch touches are counted from the stored matches, and raise one alert when there
are enough.

A trade reaches the ledger when it is closed, which can be any time after it was
opened. No trade's state is therefore dropped by age.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tradesight.operators.pairing import epoch_micros
from tradesight.operators.store import append_new_keys
from tradesight.session import ship_package
from tradesight.sources import sinks
from tradesight.streaming.jobs import FILES_PER_BATCH, ledger_stream, read_or_empty, run_available

STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MINUTE = 60_000_000
TRADE = "ticket long, login long, opened long, synced long, at_home boolean"
MEETING = "login_a long, login_b long, known long"


def matches(seen: list[tuple], new: list[tuple], gap: int) -> dict[tuple[int, int], list[int]]:
    """Matches that ``new`` trades bring among trades of one symbol, direction and minute: the moments they became known, by pair of logins.

    A trade opened shortly before the next minute also visits that one; two
    visitors have met in their own minute already.
    """
    trades = sorted([(t[2], False, t) for t in seen] + [(t[2], True, t) for t in new])
    found, start = defaultdict(list), 0
    for i, (opened, fresh, (_, login, _, synced, at_home)) in enumerate(trades):
        while trades[start][0] < opened - gap:
            start += 1
        for _, other_fresh, (_, other, _, other_synced, other_at_home) in trades[start:i]:
            if other != login and (fresh or other_fresh) and (at_home or other_at_home):
                found[min(login, other), max(login, other)].append(max(synced, other_synced))
    return found


class Meetings(StatefulProcessor):
    """The trades of one symbol, direction and minute, and what matches among them."""

    def __init__(self, gap: int, wanted: int) -> None:
        self.gap, self.wanted = gap, wanted

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.trades = handle.getListState("trades", TRADE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        seen = [tuple(t) for t in self.trades.get()]
        known = {t[0] for t in seen}  # a repeated row adds nothing
        new = {r.ticket: (r.ticket, r.login, r.opened, r.synced, r.at_home) for r in rows if r.ticket not in known}
        if new:
            self.trades.appendList(list(new.values()))
            for (login_a, login_b), moments in matches(seen, list(new.values()), self.gap).items():
                for moment in sorted(moments)[:self.wanted]:  # no later one can be the pair's last needed match
                    yield Row(login_a=login_a, login_b=login_b, known=moment)

    def close(self) -> None:
        pass


def copy_matches(trades: DataFrame, min_matches: int = 5, max_gap_seconds: int = 2) -> DataFrame:
    """A stream of matches (login_a, login_b, known) from a stream of ledger rows."""
    gap = max_gap_seconds * 1_000_000
    rows = trades.where(F.col("cmd").isin(0, 1) & F.col("open_time").isNotNull()).select(
        "symbol", "cmd", "ticket", "login", epoch_micros(F.col("open_time")).alias("opened"), epoch_micros(F.col("synced_at")).alias("synced"))
    home = F.floor(F.col("opened") / MINUTE)
    places = F.array(F.struct(home.alias("minute"), F.lit(True).alias("at_home")),
                     F.struct(F.floor((F.col("opened") + gap) / MINUTE).alias("minute"), F.lit(False).alias("at_home")))
    placed = rows.withColumn("place", F.explode(F.filter(places, lambda p: p["at_home"] | (p["minute"] > home)))).select("*", "place.*").drop("place")
    return placed.groupBy("symbol", "cmd", "minute").transformWithState(Meetings(gap, min_matches), MEETING, "Append", "None")


def reached_pairs(matches: DataFrame, min_matches: int) -> DataFrame:
    """Pairs of logins with at least ``min_matches`` matches, and when the last one needed became known."""
    nth = F.row_number().over(Window.partitionBy("login_a", "login_b").orderBy("known"))
    return matches.withColumn("nth", nth).where(F.col("nth") == min_matches).select("login_a", "login_b", F.col("known").alias("reached"))


def copy_alert_stream(spark: SparkSession, source: str, out: str, min_matches: int = 5, max_gap_seconds: int = 2,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One alert per pair of logins, as soon as they have opened ``min_matches`` trades together.

    Trades match when symbol and direction are the same and their openings lie at
    most the gap apart. ``reached_at`` is when the last of the matches needed
    became known. Matches are stored by batch and alerts by pair, so a batch
    repeated after a restart adds none.
    """
    ship_package(spark)
    stored, alerts = f"{out}/matches", f"{out}/copy_alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.sink_partition(batch, stored, "batch_id", batch_id)
        touched = read_or_empty(spark, stored, MEETING).join(batch.select("login_a", "login_b"), ["login_a", "login_b"], "left_semi")
        reached = F.expr("timestamp_ntz '1970-01-01' + make_dt_interval(0, 0, 0, reached / 1000000)")
        rows = reached_pairs(touched, min_matches).select("login_a", "login_b", reached.alias("reached_at"), F.current_timestamp().alias("alerted_at"))
        append_new_keys(spark, rows, alerts, ["login_a", "login_b"])

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    try:
        run_available(copy_matches(ledger_stream(spark, source, files_per_batch), min_matches, max_gap_seconds), handle, f"{out}/_checkpoint")
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    return read_or_empty(spark, alerts, "login_a bigint, login_b bigint, reached_at timestamp_ntz, alerted_at timestamp")
