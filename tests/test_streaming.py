"""Tests for the streaming jobs across micro-batches, restarts and mid-batch failures."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, expr

from tests.support.build import (
    FUEL_STATION_MCC,
    account,
    make_feature_row,
    money,
    make_posting,
    write_dataset,
    write_parquet,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import stop_before_publishing
from tests.support.plans import feed_reads, narrowed_scans
from weekone.jobs import inquiry, upkeep
from weekone.plans.alerts import ALERTS_SCHEMA
from weekone.schemas import (
    FEATURES,
    HISTORY_LEDGER,
    LEDGER,
    LEDGER_WITH_GROUPS,
    WORKING_LEDGER,
    SchemaError,
)
from weekone.session import clone_session
from weekone.sources.clustered import ROWS_PER_PAGE, ClusteredTable, RecentRows
from weekone.sources.tables import KeyedTable, Table
from weekone.streaming import daily, historical, ledger
from weekone.streaming.feed import Feed


class StreamingHarness:
    """Provides a feed, static tables with four accounts opened on 2024-02-20, and a target path."""

    def __init__(self, base_dir: Path):
        write_dataset(
            base_dir, card_accounts=[account(n, "2024-02-20") for n in (1, 2, 3, 4)]
        )
        self.feed = Feed(f"{base_dir}/inbox", f"{base_dir}/progress", files_per_batch=1)
        self.accounts = f"{base_dir}/card_accounts.parquet"
        self.lookup = f"{base_dir}/code_lookup.parquet"
        self.target = f"{base_dir}/target"
        self.deliveries = 0

    def deliver(self, *rows) -> None:
        self.deliveries += 1
        path = write_parquet(
            Path(self.feed.inbox, f"{self.deliveries}.parquet"), rows, LEDGER
        )
        # Spark processes files in order of modification time.
        os.utime(path, (self.deliveries, self.deliveries))

    def run(self, spark, job, *extra_args) -> None:
        job(spark, self.feed, self.accounts, self.lookup, self.target, *extra_args)


@pytest.fixture
def rig(tmp_path, monkeypatch) -> StreamingHarness:
    monkeypatch.setattr(Table, "max_loads", 1)
    return StreamingHarness(tmp_path)


def test_feed_accepts_empty_inbox_but_rejects_missing_column(spark, tmp_path):
    inbox = tmp_path / "the inbox"
    inbox.mkdir()
    feed = Feed(str(inbox), f"{tmp_path}/progress")
    assert feed.read(spark).isStreaming

    write_parquet(inbox / "1.parquet", [], HISTORY_LEDGER)

    with pytest.raises(SchemaError, match="time_post"):
        feed.read(spark)


@pytest.mark.parametrize("stop_at", ["recent_use", "target"])
def test_closed_week_is_emitted_exactly_once(spark, rig, tmp_path, stop_at):
    target_table = Table(spark, rig.target, FEATURES)
    quarantine_path = f"{tmp_path}/set_aside"
    on_time_row = make_posting(
        3, 1, "2024-03-07", amount=4, posted="2024-03-10 23:59:59"
    )
    late_row = make_posting(4, 1, "2024-03-07", amount=8, posted="2024-03-11")
    null_time_row = make_posting(5, 1, "2024-03-02", amount=16)._replace(posted=None)

    rig.deliver(make_posting(1, 1, "2024-03-02", amount=1), null_time_row)
    rig.deliver(
        make_posting(2, 1, "2024-03-01", amount=2, posted="2024-03-04"), on_time_row
    )
    rig.deliver(on_time_row)
    rig.run(spark, daily.emit_closed_weeks, quarantine_path)
    assert_same_rows(target_table.read(), [])

    rig.deliver(late_row)
    with stop_before_publishing(stop_at):
        rig.run(spark, daily.emit_closed_weeks, quarantine_path)
    rig.run(spark, daily.emit_closed_weeks, quarantine_path)

    assert_same_rows(
        target_table.read(), [make_feature_row(1, "2024-03-07", 10, 7, 0.7, 0, 0)]
    )
    assert_same_rows(
        Table(spark, quarantine_path, LEDGER).read(), [null_time_row, late_row]
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_daily_stream_retains_full_rows_only_for_open_weeks(
    spark, rig, tmp_path, adaptive
):
    spark = clone_session(spark, {"spark.sql.adaptive.enabled": adaptive})
    history_rows = [make_posting(day, 1, f"2024-03-{day:02d}") for day in range(1, 21)]
    dormant_row = make_posting(30, 2, "2023-12-01")
    active_row = make_posting(31, 1, "2024-04-19")
    first_use_row = make_posting(32, 3, "2024-04-20")
    rig.deliver(dormant_row, *history_rows, active_row, first_use_row, first_use_row)

    rig.run(spark, daily.emit_closed_weeks, f"{tmp_path}/set_aside")

    usage_state = RecentRows(spark, f"{rig.feed.progress}/recent_use", daily.USAGE_DAYS)
    assert_same_rows(
        usage_state.read(),
        [row[:2] for row in (history_rows[-1], active_row, first_use_row)],
    )
    open_weeks_state = RecentRows(
        spark, f"{rig.feed.progress}/open_weeks", WORKING_LEDGER
    )
    assert_same_rows(open_weeks_state.read(), [first_use_row])


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_daily_stream_scans_batch_at_most_three_times_and_handles_nulls(
    request, rig, session
):
    spark = request.getfixturevalue(session)
    quarantine_path = f"{rig.target}_set_aside"
    first_row = make_posting(1, 1, "2024-03-01", amount=1)
    all_null_row = (None,) * len(LEDGER)
    week_rows = [
        first_row,
        first_row,
        first_row._replace(account=None),
        make_posting(2, 1, "2024-03-07", amount=2),
    ]
    later_rows = [
        make_posting(3, 1, "2024-03-08", amount=4),
        make_posting(4, 2, "2024-03-11", amount=8),
    ]
    # A quarantined row still advances the watermark, which closes account 2's week.
    null_date_row = make_posting(5, 3, "2024-03-21")._replace(day=None)
    rig.deliver(all_null_row)
    rig.deliver(*week_rows, *later_rows)
    rig.deliver()
    rig.deliver(null_date_row, null_date_row)

    with feed_reads() as rows_read:
        rig.run(spark, daily.emit_closed_weeks, quarantine_path)

    assert 0 < max(rows_read) <= 3 * len(week_rows + later_rows)
    emitted_df = Table(spark, rig.target, FEATURES).read()
    assert_same_rows(emitted_df.select("account_id", "fwamtprch"), [(1, 3), (2, 8)])
    assert_same_rows(
        Table(spark, quarantine_path, LEDGER).read(),
        [all_null_row, null_date_row, null_date_row],
    )


def test_processes_files_regardless_of_age(spark, rig):
    rig.deliver(make_posting(1, 1, "2024-03-01"))
    Path(rig.feed.inbox, "1.parquet").touch()
    feed = replace(rig.feed, files_per_batch=None)
    ledger.keep_group_totals(spark, feed, rig.lookup, rig.target)

    rig.deliver(make_posting(2, 1, "2024-03-02"))
    ledger.keep_group_totals(spark, feed, rig.lookup, rig.target)

    assert Table(spark, rig.target, ledger.GROUP_TOTALS).read().count() == 2


def test_late_rows_shift_anchor_in_both_directions_and_update_features(spark, rig):
    table = KeyedTable(spark, rig.target, FEATURES)
    unchanged_row = make_feature_row(2, "2024-03-07", 10, 10, 1, 0, 0)

    rig.deliver(
        make_posting(1, 1, "2024-02-01", amount=1),
        make_posting(2, 1, "2024-05-26", amount=2),
        make_posting(3, 2, "2024-03-01"),
    )
    # Usage on the last day of the early period advances the anchor, so the week includes May 26.
    rig.deliver(make_posting(4, 1, "2024-05-20", amount=4))
    rig.run(spark, historical.keep_features_current)
    assert_same_rows(
        table.read(),
        [make_feature_row(1, "2024-02-07", 90, 7, 0.7, 0, 0), unchanged_row],
    )

    rig.deliver(make_posting(5, 1, "2024-02-21", amount=8))
    with stop_before_publishing("day_totals"):
        rig.run(spark, historical.keep_features_current)
    rig.run(spark, historical.keep_features_current)
    assert_same_rows(
        table.read(),
        [make_feature_row(1, "2024-02-07", 1, 9, 0.9, 0, 0), unchanged_row],
    )


def test_alert_is_raised_once_when_threshold_is_first_reached(spark, rig):
    def make_watchlist_posting(posting_id, account_id, transaction_date, posted):
        return make_posting(
            posting_id,
            account_id,
            transaction_date,
            merchant=FUEL_STATION_MCC,
            posted=posted,
        )

    rig.deliver(
        make_watchlist_posting(1, 1, "2024-03-01", "2024-03-01 10:00"),
        make_watchlist_posting(2, 1, "2024-03-01", "2024-03-01 11:00"),
        # A reversal with the same timestamp keeps account 2's count from ever reaching two.
        make_watchlist_posting(3, 2, "2024-03-01", "2024-03-01 10:00"),
        make_watchlist_posting(4, 2, "2024-03-01", "2024-03-01 11:00"),
        make_posting(
            5, 2, "2024-03-01", "cash", indicator="C", posted="2024-03-01 11:00"
        ),
        make_watchlist_posting(6, 3, "2024-03-01", "2024-03-01 10:00"),
        make_watchlist_posting(7, 4, "2024-01-01", "2024-01-01 10:00"),
        make_watchlist_posting(8, 4, "2024-02-01", "2024-02-01 10:00"),
    )
    with stop_before_publishing("day_totals"):
        rig.run(spark, historical.raise_early_alerts, 2)
    rig.deliver(
        make_watchlist_posting(9, 1, "2024-03-02", "2024-03-02 10:00"),
        # A late-arriving first use shifts account 3's week to exclude its previous debit.
        make_posting(10, 3, "2024-02-21", posted="2024-03-02 09:00"),
        make_watchlist_posting(11, 3, "2024-02-22", "2024-03-02 10:00"),
        # The first use after opening brings both earlier debits of account 4 into its week.
        make_posting(12, 4, "2024-03-02", posted="2024-03-02 10:00"),
    )
    rig.run(spark, historical.raise_early_alerts, 2)

    assert_same_rows(
        ClusteredTable(spark, rig.target, ALERTS_SCHEMA).read(),
        [
            (1, datetime(2024, 3, 1, 11), 2, money(20)),
            (4, datetime(2024, 3, 2, 10), 2, money(30)),
        ],
    )


def test_alerts_scan_batch_at_most_twice_and_handle_nulls_and_duplicates(spark, rig):
    watchlist_row = make_posting(
        1, 1, "2024-03-01", merchant=FUEL_STATION_MCC, posted="2024-03-01 10:00"
    )
    rows = [
        watchlist_row,
        watchlist_row,
        watchlist_row._replace(account=None),
        watchlist_row._replace(day=None),
    ]
    rig.deliver(*rows)
    rig.deliver(
        make_posting(2, 1, "2024-03-02", "unlisted"),
        watchlist_row._replace(posted=None),
    )

    with feed_reads() as rows_read:
        rig.run(spark, historical.raise_early_alerts, 2)

    assert 0 < max(rows_read) <= 2 * len(rows)
    alerts_df = ClusteredTable(spark, rig.target, ALERTS_SCHEMA).read()
    assert_same_rows(alerts_df, [(1, datetime(2024, 3, 1, 10), 2, money(20))])


def test_ingestion_deduplicates_out_of_order_rows_across_batches(spark, rig):
    january_row = make_posting(1, 1, "2024-01-01")
    march_row = make_posting(2, 1, "2024-03-01")
    null_time_row = march_row._replace(posted=None)
    all_null_row = (None,) * len(LEDGER)
    padded_row = march_row._replace(indicator="D ")
    late_row = make_posting(3, 9, "2023-01-01")

    rig.deliver(january_row, null_time_row, all_null_row, all_null_row)
    with stop_before_publishing("untimed_rows"):
        rig.run(spark, ledger.ingest)
    rig.deliver(march_row, march_row)
    rig.deliver(
        march_row, padded_row, january_row, late_row, null_time_row, all_null_row
    )
    rig.run(spark, ledger.ingest)

    stored_df = (
        Table(spark, rig.target, LEDGER_WITH_GROUPS).read().select(WORKING_LEDGER.names)
    )
    assert_same_rows(
        stored_df,
        [january_row, march_row, null_time_row, all_null_row, padded_row, late_row],
    )


def test_ingestion_scans_batch_at_most_twice_and_keeps_rows_with_nulls(spark, rig):
    valid_row = make_posting(1, 1, "2024-03-01")
    all_null_row = (None,) * len(LEDGER)
    null_time_row = make_posting(2, 2, "2024-03-01")._replace(posted=None)
    rows = [
        valid_row,
        valid_row._replace(account=None),
        null_time_row,
        null_time_row._replace(day=None),
        all_null_row,
    ]
    rig.deliver(*rows, *rows)
    rig.deliver()
    rig.deliver(*rows)

    with feed_reads() as rows_read:
        rig.run(spark, ledger.ingest)

    assert 0 < sum(rows_read) <= 2 * 3 * len(rows)
    stored_df = Table(spark, rig.target, LEDGER_WITH_GROUPS).read()
    assert_same_rows(stored_df.select(WORKING_LEDGER.names), rows)
    assert stored_df.where("date_open IS NOT NULL").count() == 3


def test_late_rows_update_totals_after_restart(spark, rig):
    first_row = make_posting(1, 1, "2024-03-01", amount=5, merchant=FUEL_STATION_MCC)
    rig.deliver(
        first_row,
        make_posting(2, None, "2024-03-01", "unlisted"),
        first_row._replace(day=None),
    )
    with stop_before_publishing(rig.target):
        ledger.keep_group_totals(spark, rig.feed, rig.lookup, rig.target)
    rig.deliver(
        first_row,
        make_posting(3, 1, "2024-03-01", amount=2, indicator="C", posted="2025-01-01"),
    )

    ledger.keep_group_totals(spark, rig.feed, rig.lookup, rig.target)

    assert_same_rows(
        Table(spark, rig.target, ledger.GROUP_TOTALS).read(),
        [(first_row.day, "Purchases", 3, 10, 2, 2), (first_row.day, None, 1, 10, 0, 0)],
    )


def test_rows_arriving_after_their_run_are_quarantined(spark, rig, tmp_path):
    quarantine_path = f"{tmp_path}/set_aside"
    late_rows = [
        make_posting(2, 1, "2024-03-02", amount=2),
        make_posting(3, 2, "2024-03-01"),
    ]
    rig.deliver(
        make_posting(1, 1, "2024-03-01", amount=1), make_posting(4, 3, "2024-03-20")
    )
    rig.deliver(*late_rows, make_posting(5, 3, "2024-03-17", amount=5))
    rig.deliver(make_posting(6, 4, "2024-04-20"))

    rig.run(spark, daily.emit_closed_weeks, quarantine_path)

    assert_same_rows(Table(spark, quarantine_path, LEDGER).read(), late_rows)
    emitted_df = Table(spark, rig.target, FEATURES).read()
    assert_same_rows(emitted_df.select("account_id", "fwamtprch"), [(1, 1), (3, 15)])


def test_compaction_bounds_directory_count_after_many_batches(spark, rig, tmp_path):
    def count_loads(table_path: str) -> int:
        return len(list(Path(table_path).glob("load=*")))

    quarantine_path = f"{tmp_path}/set_aside"
    batch_ids = range(1, 9)
    for batch_id in batch_ids:
        posted_at = f"2024-03-{3 * (batch_id // 2) + 1:02d} {batch_id:02d}:00"
        rig.deliver(
            make_posting(batch_id, 1, posted_at[:10], posted=posted_at),
            make_posting(-batch_id, 2, "2024-01-01", posted=posted_at),
        )

    rig.run(spark, daily.emit_closed_weeks, quarantine_path)
    upkeep.compact_table(spark, quarantine_path)
    upkeep.compact_state(spark, rig.feed.progress)

    quarantined_df = Table(spark, quarantine_path, LEDGER).read()
    assert quarantined_df.count() == len(batch_ids)
    assert len({Path(file).parent for file in quarantined_df.inputFiles()}) == 1
    assert count_loads(rig.target) == 1
    assert count_loads(f"{rig.feed.progress}/recent_use") <= 3


def test_incremental_runs_write_only_new_rows_before_and_after_compaction(spark, rig):
    rows = [make_posting(day, 1, f"2024-03-{day:02d}") for day in range(1, 6)]
    for row_count in range(1, len(rows) + 1):
        rig.deliver(*rows[:row_count])
        rig.run(spark, ledger.ingest)

        assert spark.read.parquet(str(max(Path(rig.target).iterdir()))).count() == 1
        if row_count == 3:
            upkeep.compact_table(spark, rig.target)

    assert_same_rows(spark.read.parquet(rig.target).select(WORKING_LEDGER.names), rows)


def test_incremental_daily_runs_expire_state_without_rewriting_it(spark, rig, tmp_path):
    # Account 1 is inactive for exactly 90 days and account 2 for 91, which starts a new week.
    usage_events = [(0, 1), (0, 2), (50, 3), (90, 1), (91, 2), (200, 4)]
    rows = [
        make_posting(n, account_id, date(2024, 2, 1) + timedelta(offset))
        for n, (offset, account_id) in enumerate(usage_events)
    ]
    for batch in (rows[:2], rows[2:3], rows[3:5], rows[5:]):
        rig.deliver(*batch)
        rig.run(spark, daily.emit_closed_weeks, f"{tmp_path}/set_aside")

    emitted_df = (
        Table(spark, rig.target, FEATURES)
        .read()
        .select("account_id", "seventh_tran_date")
    )
    week_start_rows = [*rows[:3], rows[4]]
    assert_same_rows(
        emitted_df, [(row.account, row.day + timedelta(6)) for row in week_start_rows]
    )
    usage_state = RecentRows(spark, f"{rig.feed.progress}/recent_use", daily.USAGE_DAYS)
    assert spark.read.parquet(usage_state.folder.location).count() == len(rows)
    assert_same_rows(usage_state.read(), [rows[-1][:2]])
    assert len(usage_state.superseded()) == 3


def replicate_across_accounts(df):
    return df.limit(1).withColumn("account_id", explode(expr("sequence(1L, 30000L)")))


def store_many_accounts(spark, rig, base_dir) -> None:
    replicate_across_accounts(spark.read.parquet(rig.accounts)).write.parquet(
        f"{base_dir}/many"
    )
    rig.accounts = f"{base_dir}/stored_accounts"
    inquiry.store_accounts(spark, f"{base_dir}/many", rig.accounts)


@pytest.mark.parametrize(
    "job",
    [
        ledger.ingest,
        daily.emit_closed_weeks,
        historical.keep_features_current,
        historical.raise_early_alerts,
    ],
)
def test_small_batch_scans_at_most_one_page_of_accounts_and_state(
    spark, rig, tmp_path, job
):
    extra_args = [f"{tmp_path}/set_aside"] * (job is daily.emit_closed_weeks)
    seed_path = write_parquet(
        tmp_path / "first.parquet", [make_posting(1, 1, "2024-03-01")], LEDGER
    )
    replicate_across_accounts(spark.read.parquet(seed_path)).write.parquet(
        f"{rig.feed.inbox}/first"
    )
    store_many_accounts(spark, rig, tmp_path)
    rig.run(spark, job, *extra_args)
    rig.deliver(make_posting(2, 12_345, "2024-03-02"))

    with narrowed_scans(job) as rows_scanned:
        rig.run(spark, job, *extra_args)

    assert 0 < max(rows_scanned) <= ROWS_PER_PAGE


def test_large_daily_batch_scans_only_accounts_whose_week_closes(spark, rig, tmp_path):
    seed_path = write_parquet(
        tmp_path / "busy.parquet", [make_posting(2, 1, "2024-03-12")], LEDGER
    )
    replicate_across_accounts(spark.read.parquet(seed_path)).write.parquet(
        f"{rig.feed.inbox}/busy"
    )
    rig.deliver(make_posting(1, 12_345, "2024-03-01"))
    rig.feed = replace(rig.feed, files_per_batch=None)
    store_many_accounts(spark, rig, tmp_path)

    with narrowed_scans(daily.emit_closed_weeks, having="date_open") as rows_scanned:
        rig.run(spark, daily.emit_closed_weeks, f"{tmp_path}/set_aside")

    assert 0 < sum(rows_scanned) <= ROWS_PER_PAGE
    emitted_df = Table(spark, rig.target, FEATURES).read()
    assert_same_rows(
        emitted_df, [make_feature_row(12_345, "2024-03-07", 10, 10, 1, 0, 0)]
    )
