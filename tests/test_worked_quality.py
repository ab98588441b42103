"""Tests for the data quality reports against hand-calculated expected results."""

from datetime import date, datetime

from tests.support.build import TRANSACTION_CODES, account
from tests.support.compare import assert_same_rows
from tests.support.worked import APRIL, MARCH, OPEN_DATE, charge, march
from weekone.quality import queries as quality


def test_account_data_issues_reports_first_matching_issue(worked):
    accounts = [
        account(1, OPEN_DATE),
        *(account(3, OPEN_DATE), account(3, None)),
        *[account(4, None)] * 2,
        account(5, None, limit=0),
        account(6, OPEN_DATE, limit=0),
    ]

    assert_same_rows(
        worked(
            quality.account_data_issues, [charge(2), charge(2), charge(None)], accounts
        ),
        [
            (2, "missing", 0, 2, None, None, None),
            (3, "conflicting", 2, 0, OPEN_DATE, OPEN_DATE, 1000),
            (4, "repeated", 2, 0, None, None, 1000),
            (5, "no_open_date", 1, 0, None, None, 0),
            (6, "no_positive_limit", 1, 0, OPEN_DATE, OPEN_DATE, 0),
        ],
    )


def test_lookup_coverage_assigns_status_to_each_code_combination(worked):
    groups_by_kind = {
        "null_code": ["A"],
        "fee": ["A"],
        "listed_twice": ["A", "A"],
        "cash": ["A", None],
    }
    lookup = [
        (*TRANSACTION_CODES[kind], group)
        for kind, groups in groups_by_kind.items()
        for group in groups
    ]
    ledger = [
        charge(1, kind=kind) for kind in ("null_code", "cash", "unlisted", "unlisted")
    ]

    assert_same_rows(
        worked(quality.lookup_coverage, ledger, tables={"code_lookup": lookup}),
        [
            (*TRANSACTION_CODES["unlisted"], 2, 20, 0, 0, "unmatched"),
            (*TRANSACTION_CODES["cash"], 1, 10, 2, 2, "ambiguous"),
            (*TRANSACTION_CODES["listed_twice"], 0, 0, 2, 1, "repeated"),
            (*TRANSACTION_CODES["fee"], 0, 0, 1, 1, "unused"),
            (*TRANSACTION_CODES["null_code"], 1, 10, 1, 1, "ok"),
        ],
    )


def test_duplicate_ids_are_classified_as_copy_repost_or_conflict(worked):
    copy = charge(1)
    repost = charge(1)
    conflict = charge(1)
    null_id = charge(1)._replace(id=None)
    posted_at = datetime(2024, 3, 1, 12)
    reposted_at = datetime(2024, 3, 5)
    duplicates = [
        copy,
        repost._replace(posted=reposted_at),
        conflict._replace(indicator="D "),
        null_id,
    ]

    assert_same_rows(
        worked(
            quality.repeated_transactions,
            [copy, repost, conflict, null_id, charge(1), *duplicates],
        ),
        [
            (copy.id, 2, 1, "copy", posted_at, posted_at),
            (repost.id, 2, 2, "repost", posted_at, reposted_at),
            (conflict.id, 2, 2, "conflict", posted_at, posted_at),
        ],
    )


def test_control_totals_track_join_fanout_and_dropped_rows(worked):
    ledger = [
        charge(1, kind="listed_twice"),
        charge(1, march(8)),
        charge(2, kind="fee"),
        charge(None),
    ]

    assert_same_rows(
        worked(quality.control_totals, ledger, [account(1, OPEN_DATE)] * 2),
        [
            ("ledger", MARCH, 4, 2, 40),
            ("with_accounts", MARCH, 6, 2, 60),
            ("with_groups", MARCH, 8, 2, 80),
            ("qualifying", MARCH, 6, 1, 60),
            ("first_week", MARCH, 4, 1, 40),
        ],
    )


def test_credit_sign_profile_counts_rows_once_per_group(worked):
    credits = [
        charge(1, kind="listed_twice", amount=n, indicator="C")
        for n in (5, -7, -1, 0, None)
    ]
    ledger = [
        *credits,
        charge(1, indicator="c"),
        charge(1, kind="unlisted")._replace(day=None),
    ]

    assert_same_rows(
        worked(quality.credit_sign_profile, ledger),
        [
            (MARCH, "Purchases", "C", 1, 2, 1, 1, -3, 13),
            (None, None, "D", 1, 0, 0, 0, 10, 10),
        ],
    )


def test_posting_delay_profile_uses_calendar_days_and_monthly_cumulative_share(worked):
    ledger = [
        charge(1, posted="2024-02-29 23:59"),
        charge(1, posted="2024-03-01 23:59"),
        charge(None),
        charge(2, march(31), posted="2024-04-01 00:00"),
        charge(2, APRIL),
        charge(3)._replace(posted=None),
    ]

    assert_same_rows(
        worked(quality.posting_delay_profile, ledger),
        [
            (MARCH, -1, 1, 1, 0.25),
            (MARCH, 0, 2, 1, 0.75),
            (MARCH, 1, 1, 1, 1.0),
            (APRIL, 0, 1, 1, 1.0),
        ],
    )


def test_qa_reconciliation_reports_both_sides_of_amount_mismatch(worked):
    ledger = [charge(1), charge(1, amount=3, indicator=""), charge(2)]
    csv_rows = [
        f"x,1,3/1/2024,{amount},2024-02-20,1000,1,1,1,5411," for amount in ("11", "3.0")
    ]
    lines = [(1, "a.csv", f"{csv_rows[0]}D"), (2, "b.csv", csv_rows[1])]
    common_values = (OPEN_DATE, 1000, 1, 1, 1, 5411, "D")

    assert_same_rows(
        worked(quality.qa_reconciliation, ledger, tables={"qa_lines": lines}),
        [(1, MARCH, 10, *common_values, 0, 1), (1, MARCH, 11, *common_values, 1, 0)],
    )


def test_daily_run_exclusions_reports_outcome_for_each_account_in_lookback(worked):
    accounts = [account(4, None), account(5, "2023-12-01"), account(6, "2023-12-02")]
    ledger = [charge(1, kind="fee"), charge(2, "2023-12-02"), charge(3, march(2))]
    ledger += [
        charge(4),
        charge(5),
        charge(6),
        charge(6, "2023-12-01"),
        charge(7, march(8)),
    ]

    assert_same_rows(
        worked(quality.daily_run_exclusions, ledger, accounts),
        [
            (1, None, "no_qualifying_rows"),
            (2, date(2023, 12, 2), "week_ended_earlier"),
            (3, march(2), "week_open"),
            (4, MARCH, "no_open_date"),
            (5, MARCH, "too_old"),
            (6, MARCH, "emitted"),
        ],
    )


def test_feature_parity_lists_mismatched_columns(worked):
    cash = charge(2, kind="cash")
    ledger = [charge(1), charge(2, indicator="C"), cash, cash, charge(99)]

    assert_same_rows(
        worked(quality.feature_parity, ledger),
        [
            (1, 1, "same", "", 0, 0),
            (2, 1, "different", "fwamtprch,fwpctprchcl,fwnumcash,fwnumthigh", -20, -1),
            (99, 0, "historical_only", None, None, None),
        ],
    )


def test_each_rule_variant_affects_only_its_target_account(worked):
    cash = charge(3, kind="cash")
    ledger = [
        charge(1, amount=1, indicator="C"),
        *(charge(2, "2024-02-01", amount=2), charge(2, amount=4)),
        *(cash, cash),
        charge(4, kind="listed_twice", amount=8),
        charge(99, amount=32),
    ]

    assert_same_rows(
        worked(quality.rule_variant_impact, ledger),
        [
            ("baseline", 5, 0, 55, 2),
            ("credits_subtracted", 5, 1, 53, 2),
            ("fixed_anchor", 5, 1, 51, 2),
            ("distinct_rows", 5, 1, 55, 1),
            ("distinct_lookup", 5, 1, 47, 2),
            ("age_gate", 4, 1, 23, 2),
        ],
    )


LATE_LEDGER = [
    *(charge(1), charge(1, march(7), amount=1, posted="2024-03-07 23:59")),
    *(charge(2), charge(2, march(7), amount=2, posted="2024-03-08")),
    *(charge(3, march(2)), charge(3, MARCH, amount=4, posted="2024-03-10")),
]


def test_late_posting_impact_reports_changed_missed_and_withdrawn_rows(worked):
    assert_same_rows(
        worked(quality.late_posting_impact, LATE_LEDGER),
        [
            (2, march(7), "changed", 10, 12, 0, 0),
            (3, march(7), "missed", None, 14, None, 0),
            (3, march(8), "withdrawn", 10, None, 0, None),
        ],
    )


def test_longer_run_delay_increases_correct_share(worked):
    metric_columns = [
        "correct_rows",
        "changed_rows",
        "missed_rows",
        "withdrawn_rows",
        "correct_share",
    ]

    tradeoff_df = worked(quality.run_delay_tradeoff, LATE_LEDGER, waits=range(4))

    assert_same_rows(
        tradeoff_df.select("wait_days", *metric_columns),
        [
            (0, 1, 1, 1, 1, 0.25),
            (1, 2, 0, 1, 1, 0.5),
            (2, 2, 0, 1, 0, 2 / 3),
            (3, 3, 0, 0, 0, 1.0),
        ],
    )
