"""Sample accounts for QA extracts and reconcile extracts against their source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    xxhash64,
)

from weekone.functions.dates import cohort_month
from weekone.functions.numbers import total
from weekone.operators.joins import skew_safe_join
from weekone.operators.ranks import top_n_per_group
from weekone.schemas import ACCOUNTS, POSTING_COLUMNS, QA_ROWS
from weekone.scratch import materialize


def sample_accounts_by_cohort(
    features: DataFrame, per_cohort: int, seed: int
) -> DataFrame:
    """Sample each monthly cohort equally. Deterministic for a seed, regardless of row order."""
    sample_order = [xxhash64(lit(seed).cast("long"), "account_id"), col("account_id")]
    cohorts = features.select("*", cohort_month())
    return top_n_per_group(
        cohorts, "cohort_month", sample_order, per_cohort
    ).withColumnsRenamed({"position": "draw_number", "group_size": "cohort_accounts"})


def reconcile_extract(
    extract: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return rows whose occurrence counts differ between the extract and the source tables.

    Only the accounts that appear in the extract are compared.
    """
    actual = extract.select(QA_ROWS.names).where(isnotnull("account_id"))
    versions = accounts.groupBy(ACCOUNTS.names).agg(count("*").alias("ledger_rows"))
    qa_accounts = (
        actual.select("account_id").distinct().join(versions, "account_id", "left")
    )
    joined = skew_safe_join(
        ledger.drop(*POSTING_COLUMNS), materialize(qa_accounts), ["account_id"]
    )
    expected = joined.withColumns(
        {
            "ledger_rows": coalesce("ledger_rows", lit(1)),
            # CSV does not distinguish empty strings from nulls.
            "debit_credit_indicator": nullif("debit_credit_indicator", lit("")),
        }
    )
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy(QA_ROWS.names)
        .agg(
            count_if(isnull("ledger_rows")).alias("file_rows"),
            total("ledger_rows").alias("ledger_rows"),
        )
        .where("file_rows != ledger_rows")
    )
