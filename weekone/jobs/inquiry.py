"""Jobs that cluster the ledger and account tables by account and run point lookups.

The posting system delivers rows in time order, so an account's rows are spread across all files.
The clustered copies are valid inputs for any job, and let jobs on a few accounts skip the rest.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from weekone.functions.labels import first_matching_label
from weekone.operators.joins import null_safe_join
from weekone.operators.lookup import code_matches
from weekone.rules import DAILY, Rules
from weekone.schemas import (
    ACCOUNTS,
    CODE_COLUMNS,
    LEDGER,
    STORED_NAMES,
    WORKING_NAMES,
    SchemaError,
)
from weekone.sources.clustered import ClusteredTable
from weekone.sources.columns import conform_to_schema
from weekone.sources.inputs import Location, read_accounts, read_ledger, read_lookup
from weekone.sources.stored import require_table

LEDGER_BUCKETS = 16


def store_ledger(
    spark: SparkSession,
    ledger: Location,
    target: str,
    buckets: int = LEDGER_BUCKETS,
    append: bool = False,
) -> None:
    """Store every ledger row unchanged in a table clustered by account.

    An account lookup opens the files of one bucket, so allow roughly one bucket per 50 GB.
    """
    table = ClusteredTable(spark, target, LEDGER, buckets)
    write = table.append if append else table.replace
    write(read_ledger(spark, ledger).withColumnsRenamed(STORED_NAMES))


def store_accounts(
    spark: SparkSession, accounts: Location, target: str, append: bool = False
) -> None:
    """Store accounts in a clustered table so each micro-batch reads only the rows it needs."""
    table = ClusteredTable(spark, target, ACCOUNTS)
    write = table.append if append else table.replace
    write(read_accounts(spark, accounts))


def inquire(
    spark: SparkSession,
    table: str,
    lookup: str,
    run_date: date,
    account_ids: Sequence[int],
    rules: Rules = DAILY,
) -> DataFrame:
    """Return the full history of the given accounts from a ledger clustered by account.

    Each distinct row includes its occurrence count (``copies``) and its ``role`` in the daily run
    for ``run_date``. Duplicate account IDs are ignored, and unknown IDs return no rows.
    """
    ledger_table = require_table(spark, table)
    if not isinstance(ledger_table, ClusteredTable):
        raise SchemaError(f"{table} is not stored by account")
    ledger_df = conform_to_schema(
        ledger_table.read_accounts(account_ids), LEDGER, table
    )
    deduplicated_df = ledger_df.groupBy(ledger_df.columns).agg(
        count("*").alias("copies")
    )
    history_df = deduplicated_df.withColumnsRenamed(WORKING_NAMES)

    transaction_date, (lookback_start, lookback_end) = col(
        "transaction_date"
    ), rules.lookback(run_date)
    role_conditions = {
        "undated": transaction_date.isNull(),
        "not_qualifying": isnull("matches"),
        "before_lookback": transaction_date < lookback_start,
        "after_lookback": transaction_date > lookback_end,
    }
    qualifying_codes_df = code_matches(read_lookup(spark, lookup), rules)
    joined_df = null_safe_join(history_df, qualifying_codes_df, CODE_COLUMNS, "left")
    return joined_df.select(
        *history_df.columns,
        first_matching_label(role_conditions, "in_lookback").alias("role"),
    )
