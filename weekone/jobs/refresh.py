"""Incremental updates to stored historical features for new postings and lookup or account changes.

Each update finds the potentially affected accounts, recomputes them and merges only the changed
rows. If the ledger is clustered by account, recomputing a few accounts reads only their data pages.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, isnull

from weekone.functions.dates import timestamp_literal
from weekone.functions.measures import has_account_and_date
from weekone.jobs.files import load_lookup
from weekone.operators.accounts import account_profiles
from weekone.operators.changes import find_changed_rows, with_change_type
from weekone.operators.joins import null_safe_join
from weekone.operators.lookup import filter_card_activity, prepare_lookup
from weekone.operators.pruning import narrowing
from weekone.plans import historical
from weekone.portfolio import Portfolio
from weekone.rules import HISTORICAL
from weekone.schemas import CODE_COLUMNS, FEATURES, LOOKUP
from weekone.scratch import materialize
from weekone.sources.inputs import Inputs, Location, read_accounts
from weekone.sources.tables import KeyedTable

POSTING_WATERMARK_KEY = "posting_time_reached"


def get_feature_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table written by :func:`build` and maintained by the incremental updates."""
    return KeyedTable(spark, location, FEATURES)


def build(
    spark: SparkSession,
    inputs: Inputs,
    target: str,
    posted_before: datetime | None = None,
) -> None:
    """Compute and store the historical features for later incremental updates.

    If ``posted_before`` is set, only ledger rows known before that time are used.
    """
    portfolio = inputs.read(spark)
    if posted_before:
        portfolio = portfolio.known_before(posted_before)
    watermark = posted_before or _get_max_posting_time(portfolio.ledger) or datetime.min
    metadata = {POSTING_WATERMARK_KEY: watermark.isoformat()}
    get_feature_table(spark, target).replace(historical.features(portfolio), metadata)


def refresh(spark: SparkSession, inputs: Inputs, target: str) -> DataFrame:
    """Update the stored features with the postings since the last build or refresh.

    Returns the inserted and updated rows. Rows with a null posting time cannot be distinguished
    from new rows, so they are reprocessed on every run. Unchanged accounts are not rewritten.
    """
    table = _require_feature_table(spark, target)
    portfolio = inputs.read(spark)
    watermark = datetime.fromisoformat(table.noted(POSTING_WATERMARK_KEY))
    posted_at = col("time_post")
    new_postings = portfolio.ledger.where(
        posted_at.isNull() | (posted_at >= timestamp_literal(watermark))
    )
    # Capture the watermark first so the next run picks up rows added to a live warehouse mid-run.
    new_watermark = _get_max_posting_time(new_postings) or watermark
    changes = _compute_feature_changes(
        table.read(),
        portfolio,
        filter_card_activity(new_postings, portfolio.lookup, HISTORICAL),
    )
    table.merge(changes, notes={POSTING_WATERMARK_KEY: new_watermark.isoformat()})
    return changes


def reclassify(
    spark: SparkSession, inputs: Inputs, new_lookup: str, target: str, quarantine: str
) -> DataFrame:
    """Apply a new version of the lookup file to features built with the previous version.

    Returns the inserted, updated and deleted rows.
    """
    table = _require_feature_table(spark, target)
    portfolio = inputs.read(spark)
    new_lookup_df = prepare_lookup(
        load_lookup(spark, new_lookup, quarantine).select(LOOKUP.names)
    )
    reclassified_codes = prepare_lookup(
        materialize(find_reclassified_codes(portfolio.lookup, new_lookup_df))
    )
    reclassified_postings = null_safe_join(
        portfolio.ledger.where(has_account_and_date()),
        reclassified_codes,
        CODE_COLUMNS,
        "left_semi",
    )
    changes = _compute_feature_changes(
        table.read(), replace(portfolio, lookup=new_lookup_df), reclassified_postings
    )
    table.merge(changes, delete=col("change") == "deleted")
    return changes


def correct_accounts(
    spark: SparkSession, inputs: Inputs, new_accounts: Location, target: str
) -> DataFrame:
    """Apply a new version of the account table to features built with the previous version.

    A late-arriving account row, a corrected opening date or limit, and a removed duplicate all
    change features without a new posting, so a refresh does not detect them.
    Returns the changed rows. The update is idempotent.
    """
    table = _require_feature_table(spark, target)
    portfolio = inputs.read(spark)
    new_accounts_df = read_accounts(spark, new_accounts, inputs.account_dates)
    corrected_accounts = (
        find_changed_rows(portfolio.accounts, new_accounts_df)
        .select("account_id")
        .distinct()
    )
    changes = _recompute_features(
        table.read(), replace(portfolio, accounts=new_accounts_df), corrected_accounts
    )
    table.merge(changes, delete=col("change") == "deleted")
    return changes


def find_reclassified_codes(old_lookup: DataFrame, new_lookup: DataFrame) -> DataFrame:
    """Return the code triples whose qualifying row count differs between two lookup versions."""
    is_qualifying = col("tran_group").isin(*HISTORICAL.qualifying_groups)
    return find_changed_rows(
        old_lookup.where(is_qualifying), new_lookup.where(is_qualifying)
    ).select(*CODE_COLUMNS)


def _compute_feature_changes(
    stored_df: DataFrame, portfolio: Portfolio, changed_rows: DataFrame
) -> DataFrame:
    """Return the feature changes for the accounts affected by the changed ledger rows."""
    affected_accounts = _find_affected_accounts(
        changed_rows, stored_df, portfolio.accounts
    )
    return _recompute_features(stored_df, portfolio, affected_accounts)


def _recompute_features(
    stored_df: DataFrame, portfolio: Portfolio, affected_accounts: DataFrame
) -> DataFrame:
    """Recompute features for ``affected_accounts`` and return the rows that changed."""
    affected_accounts = materialize(affected_accounts)
    account_filter = narrowing(affected_accounts)
    ledger, accounts, stored_df = map(
        account_filter, (portfolio.ledger, portfolio.accounts, stored_df)
    )
    current_df = historical.features(Portfolio(ledger, accounts, portfolio.lookup))
    before_df, after_df = (
        df.join(affected_accounts, "account_id", "left_semi")
        for df in (stored_df, current_df)
    )
    return materialize(
        with_change_type(before_df, after_df).where(col("change") != "unchanged")
    )


def _find_affected_accounts(
    changed_rows: DataFrame, stored_df: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the accounts with a changed row dated early enough to affect their features.

    The feature window ends on the stored seventh day or, if its anchor moves, within a week of the
    account age limit. This filters out most postings, which belong to long-established accounts.
    """
    earliest_changes = changed_rows.groupBy("account_id").agg(
        F.min("transaction_date").alias("earliest")
    )
    max_window_end = date_add(
        "last_open", HISTORICAL.age_limit_days + HISTORICAL.week_days - 1
    )
    may_affect_features = col("earliest") <= greatest(
        "seventh_tran_date", max_window_end
    )
    return (
        earliest_changes.join(stored_df, "account_id", "left")
        .join(account_profiles(accounts), "account_id", "left")
        .where(isnull("seventh_tran_date") | may_affect_features)
        .select("account_id")
    )


def _require_feature_table(spark: SparkSession, location: str) -> KeyedTable:
    table = get_feature_table(spark, location)
    if table.noted(POSTING_WATERMARK_KEY) is None:
        raise FileNotFoundError(
            f"there are no stored features at {location}; build them first"
        )
    return table


def _get_max_posting_time(ledger: DataFrame) -> datetime | None:
    return ledger.agg(F.max("time_post")).first()[0]
