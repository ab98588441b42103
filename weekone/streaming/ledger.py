"""Streaming jobs that maintain ledger tables: enriched postings, and totals per day and group."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when
from pyspark.sql.types import DateType, LongType, StringType

from weekone.functions.dates import timestamp_literal
from weekone.functions.measures import is_credit, is_debit, is_watchlist_debit
from weekone.functions.numbers import sum_money
from weekone.operators.changes import find_new_rows
from weekone.operators.lookup import with_groups
from weekone.operators.pruning import narrowing
from weekone.plans.ledger import with_accounts
from weekone.rules import DAILY
from weekone.schemas import (
    LEDGER_WITH_GROUPS,
    MONEY_TOTAL,
    WORKING_LEDGER,
    build_schema,
)
from weekone.scratch import materialize
from weekone.session import clone_session
from weekone.sources.inputs import Location, read_accounts, read_lookup
from weekone.sources.tables import Table
from weekone.streaming.feed import MicroBatch, Feed

GROUP_TOTALS = build_schema(
    transaction_date=DateType(),
    tran_group=StringType(),
    ledger_rows=LongType(),
    debit_amount=MONEY_TOTAL,
    credit_amount=MONEY_TOTAL,
    watch_debits=LongType(),
)

# Spark commits one state store per partition per batch, and the totals are small for any ledger.
TOTALS_STATE_PARTITIONS = 8

# Stored in each append's metadata as an ISO string, which sorts chronologically.
_LATEST_POSTING_KEY = "newest_posting"


def ingest(
    spark: SparkSession, feed: Feed, accounts: Location, lookup: str, target: str
) -> None:
    """Deduplicate and enrich incoming postings, then append them to the target table.

    Duplicates share a posting time, so a batch is compared only with stored rows posted at or after
    its earliest posting. For an ordered feed there are almost none. Out-of-order data is slower,
    but unlike with a watermark no rows are lost. Rows without a posting time can arrive at any
    point and are tracked in a separate table for deduplication. Each batch writes only its own
    rows, so the target is plain Parquet.
    """
    groups_df = read_lookup(spark, lookup).distinct()
    table = Table(spark, target, LEDGER_WITH_GROUPS)
    untimed_table = Table(spark, f"{feed.progress}/untimed_rows", WORKING_LEDGER)

    def enrich_postings(
        df: DataFrame, batch: MicroBatch, summary_df: DataFrame
    ) -> DataFrame:
        accounts_df = narrowing(summary_df)(read_accounts(spark, accounts))
        joined_df = with_accounts(
            df, materialize(accounts_df.distinct()), skewed_like=batch.rows
        )
        return with_groups(joined_df, groups_df)

    def process_batch(batch: MicroBatch) -> None:
        # The untimed table is written last, so a batch not committed to it can be retried.
        if not batch.missing_from(untimed_table):
            return
        summary_df = materialize(_summarize_batch(batch.rows))
        if batch.missing_from(table):
            bounds = _get_batch_bounds(summary_df)
            new_rows_df = find_new_rows(
                batch.rows, _read_dedup_candidates(bounds, table, untimed_table)
            )
            latest_posting = max(
                table.noted(_LATEST_POSTING_KEY, ""), str(bounds.newest or "")
            )
            metadata = {**batch.notes(), _LATEST_POSTING_KEY: latest_posting}
            table.append_any(enrich_postings(new_rows_df, batch, summary_df), metadata)
        untimed_df = summary_df.where(isnotnull("untimed")).select("untimed.*")
        untimed_table.append_any(
            untimed_df.sortWithinPartitions("transaction_date"), batch.notes()
        )

    feed.run(feed.read(spark), process_batch, [table, untimed_table])


def keep_group_totals(
    spark: SparkSession, feed: Feed, lookup: str, target: str
) -> None:
    """Maintain totals per day and transaction group, including arbitrarily late postings.

    There is no watermark: the state is one row per calendar day and group.
    """
    spark = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(TOTALS_STATE_PARTITIONS)}
    )
    dated_df = feed.read(spark).where(isnotnull("transaction_date"))
    amount = col("transaction_amount")
    totals_df = (
        with_groups(dated_df, read_lookup(spark, lookup).distinct())
        .groupBy("transaction_date", "tran_group")
        .agg(
            count("*").alias("ledger_rows"),
            sum_money(when(is_debit(), amount)).alias("debit_amount"),
            sum_money(when(is_credit(), amount)).alias("credit_amount"),
            count_if(is_watchlist_debit(DAILY)).alias("watch_debits"),
        )
    )
    table = Table(spark, target, GROUP_TOTALS)
    feed.run(
        totals_df, lambda batch: table.replace(batch.rows), [table], mode="complete"
    )


def _summarize_batch(df: DataFrame) -> DataFrame:
    """Return posting time ranges per account, and distinct rows with no posting time in ``untimed``.

    Every action on a batch rereads all its columns, so both are computed in a single pass.
    """
    untimed_struct = when(isnull("time_post"), struct(*df.columns)).alias("untimed")
    return df.groupBy("account_id", untimed_struct).agg(
        F.min("time_post").alias("oldest"), F.max("time_post").alias("newest")
    )


def _get_batch_bounds(summary_df: DataFrame) -> Row:
    """Return a batch's posting time range and the transaction date range of its untimed rows."""
    return summary_df.agg(
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
        F.min("untimed.transaction_date").alias("first_untimed"),
        F.max("untimed.transaction_date").alias("last_untimed"),
    ).first()


def _read_dedup_candidates(
    bounds: Row, table: Table, untimed_table: Table
) -> DataFrame:
    """Read the stored rows that a batch with these bounds could duplicate."""
    txn_date = col("transaction_date")
    date_filter = txn_date.isNull() | txn_date.between(
        bounds.first_untimed, bounds.last_untimed
    )
    untimed_df = untimed_table.read().where(date_filter)
    if bounds.oldest is None:
        return untimed_df
    recent_df = table.read_newest(
        lambda metadata: metadata[_LATEST_POSTING_KEY] >= str(bounds.oldest)
    )
    overlapping_df = recent_df.where(
        col("time_post") >= timestamp_literal(bounds.oldest)
    )
    return untimed_df.unionByName(overlapping_df.select(untimed_df.columns))
