"""Version history (SCD Type 2) of the historical features as postings arrive each day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    datediff,
    equal_null,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import DateType, IntegerType

from weekone.functions.dates import posting_date
from weekone.functions.measures import NET_MEASURES, net_measures
from weekone.operators.accounts import with_account_terms
from weekone.operators.days import DAY_KEY, sums
from weekone.operators.lookup import qualifying_rows
from weekone.operators.weeks import (
    anchor_date,
    may_fall_in_week,
    landmarks,
    week_features,
)
from weekone.portfolio import Portfolio
from weekone.rules import HISTORICAL
from weekone.schemas import FEATURES, build_schema

FEATURE_VERSIONS = build_schema(
    FEATURES["account_id"],
    version_number=IntegerType(),
    valid_from=DateType(),
    valid_to=DateType(),
    **{field.name: field.dataType for field in FEATURES[1:]},
)


def build_feature_versions(
    portfolio: Portfolio, first_run: date, last_run: date
) -> DataFrame:
    """Return one row per account and range of run dates over which its features were unchanged.

    Each run uses the rows posted before its date. ``valid_to`` is the first run date of the next
    version, or null for the latest version.
    """
    snapshots = _states(portfolio, first_run, last_run)
    by_date = Window.partitionBy("account_id").orderBy("valid_from")
    values = struct(*FEATURES.names)
    return (
        snapshots.withColumn("unchanged", equal_null(values, lag(values).over(by_date)))
        .where(~col("unchanged"))
        .withColumn("version_number", row_number().over(by_date))
        .withColumn("valid_to", lead("valid_from").over(by_date))
        .select(FEATURE_VERSIONS.names)
    )


def _states(portfolio: Portfolio, first_run: date, last_run: date) -> DataFrame:
    """Compute an account's features as of each run date with new rows that could affect them.

    Rows are aggregated by transaction date and first visible run date. Totals already beyond every
    possible week on arrival have no effect and are dropped, leaving only a few per account.
    """
    snapshot = portfolio.known_before(last_run)
    seen_from = greatest(date_add(posting_date(), 1), lit(first_run)).alias("seen_from")
    partial_totals = (
        qualifying_rows(snapshot.ledger, snapshot.lookup, HISTORICAL)
        .groupBy(*DAY_KEY, seen_from)
        .agg(*sums(net_measures(HISTORICAL)))
    )
    by_account = Window.partitionBy("account_id")
    running_window = by_account.orderBy("seen_from")
    candidates = (
        with_account_terms(partial_totals, snapshot.accounts, HISTORICAL)
        .withColumns(
            {name: F.min(day).over(running_window) for name, day in landmarks().items()}
        )
        .where(may_fall_in_week(HISTORICAL))
    )
    week = struct(
        col("seen_from").alias("valid_from"),
        anchor_date(HISTORICAL).alias("anchor_date"),
        "first_date",
        "early_open",
    )

    def includes_row(week: Column) -> Column:
        offset = datediff("transaction_date", week["anchor_date"])
        return (week["valid_from"] >= col("seen_from")) & (
            offset < HISTORICAL.week_days
        )

    # An account has at most one week for each run date.
    days = candidates.withColumn("weeks", collect_set(week).over(by_account)).select(
        "account_id",
        "factor",
        "max_limit",
        *NET_MEASURES,
        inline(F.filter("weeks", includes_row)),
    )
    return week_features(days, HISTORICAL, ["valid_from"])
