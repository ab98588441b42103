"""Find when an account's high-risk count first reaches a threshold under the historical rules.

The count is not a simple running sum, because a posting can move the anchor and shift earlier
rows into or out of the week. However, the anchor only moves earlier, apart from one forward jump
when the account's first early-activity row arrives. Each day is therefore in the week for at most
two intervals of posting time. Each row emits its measures as a delta at the start of an interval
and the negated delta at the end, and the count is the running sum of those deltas.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import LongType, TimestampNTZType

from weekone.functions.dates import timestamp_literal
from weekone.functions.measures import NET_MEASURES
from weekone.functions.numbers import from_cents, total
from weekone.operators.days import DAY_KEY
from weekone.operators.joins import skew_safe_join
from weekone.operators.ranks import running_totals
from weekone.operators.weeks import over_past_days
from weekone.rules import HISTORICAL
from weekone.schemas import MONEY, build_schema

ALERTS_SCHEMA = build_schema(
    account_id=LongType(),
    alert_time=TimestampNTZType(),
    fwnumthigh=LongType(),
    fwamtprch=MONEY,
)


def high_risk_count() -> Column:
    """Return a row's or daily total's contribution to ``fwnumthigh``, before the account factor."""
    return coalesce("cash_count", lit(0)) + coalesce("watch_count", lit(0))


def with_interval_bounds(days: DataFrame, threshold: int) -> DataFrame:
    """Add the posting times that bound each day's active intervals, and flag alert candidates.

    ``days`` must include the account terms. New days also have ``arrived``, their earliest
    posting time, and ``rise``, the sum of their rows' positive counts. Both are null for
    pre-existing days.

    ``jump`` is the arrival time of the account's first early-activity row. ``exit_before_jump`` and
    ``exit_after_jump`` are the first arrival times of any day and of an early day, respectively,
    at least a week older; each is null until one arrives. ``may_alert`` is false if a day has no
    active interval, or if its account cannot reach ``threshold`` in any row order.
    """
    by_account = Window.partitionBy("account_id")
    week_days = HISTORICAL.week_days
    arrival = coalesce("arrived", timestamp_literal(datetime.min))
    arrivals = {
        "arrival": arrival,
        "early_arrival": when(isnotnull("early_open"), arrival),
    }
    bounds = {
        "jump": F.min("early_arrival").over(by_account),
        "exit_before_jump": over_past_days("min(arrival)", None, week_days),
        "exit_after_jump": over_past_days("min(early_arrival)", None, week_days),
    }
    has_interval = coalesce(
        *(start for start, _ in _active_intervals(col("arrival")))
    ).isNotNull()
    max_increase = when(has_interval, greatest("rise", high_risk_count(), lit(0)))
    may_alert = has_interval & (
        F.sum(max_increase).over(by_account) * col("factor") >= threshold
    )
    bounded = days.withColumns(arrivals).withColumns(bounds)
    return bounded.select(*days.columns, *bounds, may_alert.alias("may_alert"))


def first_alerts(days: DataFrame, postings: DataFrame, threshold: int) -> DataFrame:
    """Return each account's time and state at its first posting with a count >= ``threshold``.

    ``days`` is the materialized output of :func:`with_interval_bounds`. ``postings`` holds the
    source rows of the new days, with their net measures. Pre-existing days use their own totals.
    """
    day_cols = [*DAY_KEY, "factor", "jump", "exit_before_jump", "exit_after_jump"]
    min_timestamp = timestamp_literal(datetime.min)
    factor = col("factor")
    new_days = days.where("may_alert AND arrived IS NOT NULL").select(*day_cols)
    existing_days = days.where("may_alert AND arrived IS NULL").select(
        *day_cols, *NET_MEASURES
    )
    rows = skew_safe_join(postings, new_days, DAY_KEY).unionByName(
        existing_days.withColumn("time_post", min_timestamp)
    )
    deltas = (
        rows.select("account_id", factor, inline(_delta_events()))
        .where(isnotnull("moment"))
        .groupBy("account_id", factor, "moment")
        .agg(total("high").alias("high"), total("cents").alias("cents"))
    )
    running_count = col("high_through") * factor
    return (
        running_totals(deltas, ["account_id"], ["moment"], ["high", "cents"])
        .where((col("moment") > min_timestamp) & (running_count >= threshold))
        .groupBy("account_id")
        .agg(
            F.min("moment").alias("alert_time"),
            min_by(running_count, "moment").alias("fwnumthigh"),
            from_cents(min_by("cents_through", "moment") * F.max(factor)).alias(
                "fwamtprch"
            ),
        )
    )


def _delta_events() -> Column:
    """Build an array of timestamped deltas for a row entering and leaving the week."""

    def build_event(timestamp: Column, risk_count: Column, cents: Column) -> Column:
        return struct(
            timestamp.alias("moment"), risk_count.alias("high"), cents.alias("cents")
        )

    risk_count = high_risk_count()
    cents = col("purchase_cents")
    events = []
    for start, end in _active_intervals(col("time_post")):
        events += [
            build_event(start, risk_count, cents),
            build_event(end, -risk_count, -cents),
        ]
    return array(*events)


def _active_intervals(arrival: Column) -> list[tuple[Column, Column]]:
    """Return the (start, end) bounds of the active intervals before and after the anchor jump.

    The end is null for an open-ended interval, and both are null if the interval never occurs.
    """

    def build_interval(start: Column, end: Column) -> tuple[Column, Column]:
        is_valid = start.isNotNull() & (end.isNull() | (start < end))
        return when(is_valid, start), when(is_valid, end)

    jump = col("jump")
    return [
        build_interval(arrival, least(jump, "exit_before_jump")),
        build_interval(
            when(jump.isNotNull(), greatest(arrival, jump)), col("exit_after_jump")
        ),
    ]
