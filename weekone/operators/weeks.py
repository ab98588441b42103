"""Identify first weeks in daily account activity and aggregate them into features.

The windows here are partitioned by account, so their input must be pre-aggregated to at most
a few rows per account and day.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    sequence,
    unix_date,
    when,
)

from weekone.functions.dates import epoch_week
from weekone.functions.measures import NET_MEASURES
from weekone.functions.numbers import from_cents, percent_of_limit, total
from weekone.operators.accounts import within_age_limit
from weekone.operators.bloom import aggregate_by_period
from weekone.operators.joins import fits_broadcast
from weekone.rules import Rules
from weekone.scratch import materialize


def over_past_days(
    agg_expr: str, max_days_back: int | None, min_days_back: int
) -> Column:
    """Aggregate an account's rows from ``max_days_back`` to ``min_days_back`` days before each row.

    If ``max_days_back`` is None, the lookback is unbounded. The window is written in SQL because
    the DataFrame API cannot express a range frame in days over a date column.
    """
    start = "UNBOUNDED" if max_days_back is None else f"{max_days_back:d}"
    return expr(
        f"{agg_expr} OVER (PARTITION BY account_id ORDER BY transaction_date"
        f" RANGE BETWEEN {start} PRECEDING AND {min_days_back:d} PRECEDING)"
    )


def starts_episode(idle_days: Column, rules: Rules) -> Column:
    """Check if a daily run would see no prior activity. ``idle_days`` is null on the first day."""
    return idle_days.isNull() | (idle_days > rules.age_limit_days)


def episode_starts(activity: DataFrame, rules: Rules) -> DataFrame:
    """Return each episode's ``account_id`` and ``first_date``. The input may be unaggregated.

    Dates are grouped into buckets too short to contain the gap between two episodes, so only
    the first and last activity dates in each bucket need to be shuffled.
    """
    bucket = floor(unix_date("transaction_date") / (rules.age_limit_days + 1))
    buckets = activity.groupBy("account_id", bucket.alias("block")).agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    previous_date = lag("last_date").over(
        Window.partitionBy("account_id").orderBy("block")
    )
    return (
        buckets.withColumn("idle_days", datediff("first_date", previous_date))
        .where(starts_episode(col("idle_days"), rules))
        .select("account_id", "first_date")
    )


def landmarks() -> dict[str, Column]:
    """Return the date expressions whose per-account minimums determine the first week.

    The minimums are the first activity date (``first_date``), the first early activity date
    (``first_early``) and the earliest opening date with early activity (``early_open``).
    """
    day = col("transaction_date")
    opened = col("early_open")
    return {
        "first_date": day,
        "first_early": when(opened.isNotNull(), day),
        "early_open": opened,
    }


def anchor_date(rules: Rules) -> Column:
    """Return the date the week is counted from, based on the account's :func:`landmarks`."""
    return (
        coalesce("first_early", "first_date")
        if rules.moving_anchor
        else col("first_date")
    )


def with_anchors(
    days: DataFrame, rules: Rules, only: Column | None = None
) -> DataFrame:
    """Add the account's :func:`landmarks` and ``anchor_date`` to each daily row.

    If some days have no qualifying rows, ``only`` must be a predicate selecting those that do.
    """
    by_account = Window.partitionBy("account_id")
    min_dates = {
        name: F.min(day if only is None else when(only, day)).over(by_account)
        for name, day in landmarks().items()
    }
    return days.withColumns(min_dates).withColumn("anchor_date", anchor_date(rules))


def day_offset() -> Column:
    """Return the days since the anchor date, negative for rows before a moved anchor."""
    return datediff("transaction_date", "anchor_date")


def in_week(rules: Rules) -> Column:
    """Check if an anchored row counts toward the week, which has an upper but no lower bound."""
    in_range = day_offset() < rules.week_days
    return in_range & within_age_limit(rules) if rules.age_gate else in_range


def may_fall_in_week(rules: Rules) -> Column:
    """Check if a day is in a moving anchor's week, or could be once more rows arrive.

    Once an account has early activity, its anchor can only move earlier. Until then it can also
    move later, at most to the end of the age limit.
    """
    last_early = date_add("last_open", rules.age_limit_days)
    latest_anchor = coalesce("first_early", greatest("first_date", last_early))
    return datediff("transaction_date", latest_anchor) < rules.week_days


def totals_in_weeks(
    ledger: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    weeks: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Aggregate ``ledger`` by day and join each total to every week that contains it.

    A week spans ``first_date`` through the last of ``rules.week_days`` days from ``anchor_date``.
    Rows outside all weeks are dropped before any shuffle: exactly if the weeks can be broadcast,
    and otherwise by Bloom filters on account and calendar week. Joining after ``aggregate``
    avoids task skew from pooled accounts.
    """
    weeks = materialize(weeks.withColumnRenamed("account_id", "week_account"))
    day = col("transaction_date")
    last_day = date_add("anchor_date", rules.week_days - 1)
    same_account = col("account_id") == col("week_account")
    join_condition = same_account & day.between(col("first_date"), last_day)
    if fits_broadcast(weeks):
        weeks = broadcast(weeks)
        totals = aggregate(ledger.join(weeks, join_condition, "left_semi"))
    else:
        calendar_week = explode(
            sequence(epoch_week("first_date"), epoch_week(last_day))
        )
        keys = weeks.select("week_account", calendar_week).toDF("account_id", "week")
        totals = aggregate_by_period(ledger, keys, aggregate)
    return totals.join(weeks, join_condition).drop("week_account")


def week_features(
    days: DataFrame, rules: Rules, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily totals into one feature row per account, ``first_date`` and ``extra_keys``.

    ``days`` must contain the net measures, the week's ``first_date``, ``anchor_date`` and
    ``early_open``, and the account's ``factor`` and ``max_limit``.
    """
    seventh_day = date_add("first_date", rules.week_days - 1).alias("seventh_tran_date")
    measures = {name: col(name) for name in NET_MEASURES}
    features = feature_aggregates(measures, col("anchor_date"), col("factor"))
    return days.groupBy("account_id", seventh_day, *extra_keys).agg(*features)


def feature_aggregates(
    measures: Mapping[str, Column], anchor: Column, factor: Column
) -> list[Column]:
    """Build the six feature aggregates over one week's daily rows."""
    cents, cash_count, watch_count = (
        total(measures[name]) * F.max(factor) for name in NET_MEASURES
    )
    purchases = from_cents(cents)
    days_to_first_use = datediff(F.max(anchor), F.min("early_open"))
    return [
        coalesce(days_to_first_use, lit(0)).cast("long").alias("days_to_ftran"),
        purchases.alias("fwamtprch"),
        percent_of_limit(purchases, F.max("max_limit")).alias("fwpctprchcl"),
        watch_count.alias("fwmccnumth"),
        cash_count.alias("fwnumcash"),
        (cash_count + watch_count).alias("fwnumthigh"),
    ]
