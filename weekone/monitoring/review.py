"""Reports for manual review of the riskiest new accounts and the merchant watch list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, count_if, desc, try_divide

from weekone.functions.measures import is_debit
from weekone.functions.numbers import total
from weekone.operators.days import DAY_KEY, sums
from weekone.operators.lookup import qualifying_rows
from weekone.operators.ranks import top_n_per_group
from weekone.operators.weeks import totals_in_weeks
from weekone.plans import historical
from weekone.portfolio import Portfolio
from weekone.rules import HISTORICAL
from weekone.sources.columns import create_single_column_df


def build_review_queue(daily_features: DataFrame, per_day: int) -> DataFrame:
    """Return each daily cohort's top ``per_day`` accounts by high-risk transaction count."""
    order_by = [desc("fwnumthigh"), desc("fwpctprchcl"), asc("account_id")]
    return top_n_per_group(
        daily_features, "seventh_tran_date", order_by, per_day
    ).select(
        "seventh_tran_date",
        col("position").alias("queue_position"),
        "account_id",
        "fwnumthigh",
        "fwpctprchcl",
        "fwamtprch",
        col("group_size").alias("cohort_accounts"),
    )


def summarize_merchant_codes(portfolio: Portfolio, outcomes: DataFrame) -> DataFrame:
    """Compute first-week debits and subsequent bad rate per merchant code, watch-listed or not."""
    mcc = col("merchant_category_code")
    debits = portfolio.ledger.where(is_debit() & mcc.isNotNull())
    measures = {"debit_rows": col("matches"), "cash_rows": col("cash_matches")}
    daily_totals = totals_in_weeks(
        qualifying_rows(debits, portfolio.lookup, HISTORICAL),
        lambda df: df.groupBy(*DAY_KEY, mcc).agg(*sums(measures)),
        historical.get_first_weeks(portfolio).select(
            "account_id", "first_date", "anchor_date", "factor"
        ),
        HISTORICAL,
    )
    usage = (
        daily_totals.groupBy("account_id", mcc)
        .agg(*sums({name: col(name) * col("factor") for name in measures}))
        .join(outcomes, "account_id", "left")
    )
    watch_list_df = create_single_column_df(
        usage.sparkSession, "merchant_category_code", HISTORICAL.watch_list
    )
    return (
        usage.unionByName(watch_list_df, allowMissingColumns=True)
        .groupBy(mcc, mcc.isin(*HISTORICAL.watch_list).alias("on_watch_list"))
        .agg(
            total("debit_rows").alias("debit_rows"),
            total("cash_rows").alias("cash_rows"),
            count("account_id").alias("accounts"),
            count("went_bad").alias("labelled_accounts"),
            count_if("went_bad").alias("bad_accounts"),
        )
        .withColumn("bad_rate", try_divide("bad_accounts", "labelled_accounts"))
    )
