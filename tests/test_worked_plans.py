"""Compare the feature plans and batch jobs with hand-calculated results."""

from datetime import date, timedelta

from tests.support.build import FUEL_STATION_MCC, account, money
from tests.support.compare import assert_same_rows
from tests.support.worked import MARCH, OPEN_DATE, charge, march
from weekone.jobs import queries as jobs
from weekone.plans import queries as plans


def test_progress_forward_fills_inactive_days_and_rounds_each_day_independently(worked):
    ledger = [
        charge(1, amount=1.25),
        charge(1, march(3), amount=0.10, posted="2024-05-01"),
        charge(1, march(7), "cash", merchant=FUEL_STATION_MCC),
        charge(1, march(8)),
    ]
    day1_totals = (money(1.25), money(0.12))
    day3_totals = (money(1.35), money(0.14))
    expected_by_day = (
        [(*day1_totals, 0, 0, 0)] * 2
        + [(*day3_totals, 0, 0, 0)] * 4
        + [(*day3_totals, 1, 1, 2)]
    )

    assert_same_rows(
        worked(plans.first_week_progress, ledger),
        [
            (1, march(7), day, march(day), *values)
            for day, values in enumerate(expected_by_day, 1)
        ],
    )


def test_horizons_end_relative_to_adjusted_anchor_and_have_no_lower_bound(worked):
    days = ["2024-01-01", MARCH, march(7), march(8), march(14), march(15)]
    ledger = [charge(1, day, amount=10 * 2**index) for index, day in enumerate(days)]

    assert_same_rows(
        worked(plans.multi_horizon_features, ledger, horizons=(7, 14, 90)),
        [
            (1, 7, march(7), 70, 7, 0, 0, 0),
            (1, 14, march(14), 310, 31, 0, 0, 0),
            (1, 90, date(2024, 5, 29), 630, 63, 0, 0, 0),
        ],
    )


def test_intermediate_totals_separate_debits_from_credits_and_include_rows_before_anchor(
    worked,
):
    ledger = [
        charge(1, "2024-02-01", amount=5),
        charge(1, amount=2, indicator="C"),
        charge(1, march(7), "cash", merchant=FUEL_STATION_MCC),
        charge(1, march(8), "cash", indicator="C"),
    ]

    assert_same_rows(
        worked(plans.first_week_workings, ledger),
        [(1, date(2024, 2, 1), MARCH, OPEN_DATE, 1000, 1, 3, 5, 2, 1, 0, 1)],
    )


def test_new_episode_starts_only_after_gap_exceeds_90_days(worked):
    second_date = MARCH + timedelta(90)
    third_date = MARCH + timedelta(181)
    ledger = [
        charge(1),
        charge(1),
        charge(1, second_date),
        charge(1, third_date),
        charge(99),
    ]
    ledger.append(charge(1, second_date + timedelta(40), "fee"))

    assert_same_rows(
        worked(plans.activity_episodes, ledger),
        [
            (1, 1, MARCH, second_date, 2, None, True),
            (1, 2, third_date, third_date, 1, 91, False),
            (99, 1, MARCH, MARCH, 1, None, False),
        ],
    )


def test_activation_curve_counts_unused_accounts_within_observation_window(worked):
    accounts = [
        account(1, MARCH),
        account(1, march(9)),
        account(2, MARCH),
        account(3, march(3)),
    ]
    ledger = [charge(1, "2024-02-01"), charge(1, march(3)), charge(3, march(3))]

    assert_same_rows(
        worked(plans.activation_curve, ledger, accounts, observed_until=march(4)),
        [
            (MARCH, 0, 3, 1, 1 / 3),
            (MARCH, 1, 3, 1, 1 / 3),
            (MARCH, 2, 2, 1, 0.5),
            (MARCH, 3, 2, 1, 0.5),
        ],
    )


def test_feature_history_adds_version_only_when_posting_changes_a_feature(worked):
    ledger = [
        charge(1, march(10))._replace(posted=None),
        charge(1, march(11), amount=20),
        charge(1, march(12), "transfer"),
        charge(1, march(13), amount=-20),
        charge(1, march(17)),
        charge(1, MARCH, amount=40, posted="2024-03-20"),
        charge(1, MARCH, amount=80, posted="2024-03-25"),
    ]

    assert_same_rows(
        worked(jobs.feature_history, ledger, first_run=march(5), last_run=march(25)),
        [
            (1, 1, march(5), march(12), march(16), 19, 10, 1, 0, 0, 0),
            (1, 2, march(12), march(14), march(16), 19, 30, 3, 0, 0, 0),
            (1, 3, march(14), march(21), march(16), 19, 10, 1, 0, 0, 0),
            (1, 4, march(21), None, march(7), 10, 40, 4, 0, 0, 0),
        ],
    )
