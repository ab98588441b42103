"""Data quality queries over a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekone.defaults import FIRST_RUN_DATE, LAST_RUN_DATE, RUN_DATE
from weekone.plans import daily, historical
from weekone.quality import dimensions, extracts, lateness, ledger, parity
from weekone.sources.dataset import Dataset
from weekone.sources.records import get_accepted_rows, parse_qa_records


def account_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose features are distorted by missing, duplicate or invalid account data."""
    dataset = Dataset(spark, data_dir)
    return dimensions.find_account_issues(
        dataset.ledger(), dataset.read("card_accounts")
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals per code combination, flagging missing, duplicate or ambiguous mappings."""
    dataset = Dataset(spark, data_dir)
    return dimensions.compute_code_coverage(
        dataset.ledger(), dataset.read("code_lookup")
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs. The daily job drops exact copies but counts each version."""
    return ledger.find_duplicate_transaction_ids(Dataset(spark, data_dir).ledger())


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals at each stage of the historical job to locate fan-out or row loss."""
    return ledger.compute_stage_totals(Dataset(spark, data_dir).portfolio())


def credit_sign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile debit and credit signs over time to determine how credits should be netted."""
    dataset = Dataset(spark, data_dir)
    return ledger.profile_amount_signs(dataset.ledger(), dataset.lookup())


def posting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction posting delays to help choose a run delay."""
    return ledger.profile_posting_delays(Dataset(spark, data_dir).ledger())


def qa_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are missing, extra or altered in the QA extracts."""
    dataset = Dataset(spark, data_dir)
    extract = get_accepted_rows(parse_qa_records(dataset.read("qa_lines")))
    return extracts.reconcile_extract(
        extract, dataset.ledger(), dataset.read("card_accounts")
    )


def daily_run_exclusions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report why each account in a daily run's lookback window was included or excluded."""
    return daily.exclusions(Dataset(spark, data_dir).portfolio(), run_date)


def feature_parity(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Compare historical (training) and daily (serving) features to detect skew between them."""
    portfolio = Dataset(spark, data_dir).portfolio()
    daily_df = daily.replay(portfolio, first_run, last_run)
    return parity.compare_jobs(historical.features(portfolio), daily_df)


def rule_variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feature impact of each rule that differs between the two jobs."""
    return parity.summarize_variant_impact(Dataset(spark, data_dir).portfolio())


def late_posting_impact(
    spark: SparkSession,
    data_dir: str,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Find daily rows that were wrong or missing because transactions posted after the run."""
    return lateness.find_late_posting_errors(
        Dataset(spark, data_dir).portfolio(), first_run, last_run
    )


def run_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    waits: Sequence[int] = lateness.RUN_DELAY_DAYS,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Count the daily rows that would be correct for each run delay in ``waits``, in days."""
    return lateness.summarize_errors_by_delay(
        Dataset(spark, data_dir).portfolio(), first_run, last_run, waits
    )
