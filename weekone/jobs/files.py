"""Jobs for manually maintained CSV files: QA extract import and export, and lookup updates.

The ``lines`` location points to either the text files themselves or a table of their raw lines
whose name ends in ``.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType

from weekone.functions.cells import is_date_column_name
from weekone.functions.spellings import COMMON_DATE_FORMATS
from weekone.operators.joins import skew_safe_join
from weekone.plans import historical
from weekone.quality.extracts import sample_accounts_by_cohort
from weekone.schemas import (
    FEATURES,
    HISTORY_LEDGER,
    LOOKUP,
    LOOKUP_LINES,
    QA_LINES,
    QA_ROWS,
    build_schema,
)
from weekone.scratch import materialize
from weekone.sources.inputs import Inputs, read_lookup, write_csv
from weekone.sources.records import (
    QA_HEADER,
    parse_lookup_records,
    parse_qa_records,
    read_lines,
    split_lines,
    validation_status,
    drop_header_and_empty_lines,
)
from weekone.sources.spellings import detect_date_formats, parse_date_columns
from weekone.sources.tables import Table, append_routed

QA_TABLE_SCHEMA = build_schema(QA_LINES["line_id"], *QA_ROWS)
QA_QUARANTINE_SCHEMA = build_schema(*QA_LINES, reason=StringType())
LOOKUP_QUARANTINE_SCHEMA = build_schema(*LOOKUP_LINES, reason=StringType())


def load_qa(spark: SparkSession, lines: str, target: str, quarantine: str) -> DataFrame:
    """Append valid QA extract lines to a typed table and quarantine malformed ones.

    Returns the accepted rows.
    """
    tables = {
        "rejected": Table(spark, quarantine, QA_QUARANTINE_SCHEMA),
        "accepted": Table(spark, target, QA_TABLE_SCHEMA),
    }
    records_df = parse_qa_records(read_lines(spark, lines, QA_LINES))
    return append_routed(records_df, validation_status(), tables)["accepted"]


def convert_dates(
    spark: SparkSession,
    lines: str,
    target: str,
    quarantine: str,
    spellings: Sequence[str] = COMMON_DATE_FORMATS,
    header: Sequence[str] = QA_HEADER,
) -> DataFrame:
    """Append raw lines to a table, parsing dates with the formats detected in each file.

    Columns with ``date`` or ``Date`` in their name are parsed as dates; the others remain strings.
    Malformed lines, and those with a date that does not match the detected format, are
    quarantined. Returns the detected format for each file and column.
    """
    records_df = split_lines(
        drop_header_and_empty_lines(read_lines(spark, lines, QA_LINES), header)
    )
    formats_df = materialize(detect_date_formats(records_df, header, spellings))
    column_types = {
        name.lower(): DateType() if is_date_column_name(name) else StringType()
        for name in header
    }
    tables = {
        "rejected": Table(spark, quarantine, QA_QUARANTINE_SCHEMA),
        "accepted": Table(spark, target, build_schema(*QA_LINES[:2], **column_types)),
    }
    parsed_df = parse_date_columns(records_df, header, spellings, formats_df)
    append_routed(
        parsed_df.toDF(*map(str.lower, parsed_df.columns)), validation_status(), tables
    )
    return formats_df


def run_historical_from_qa(
    spark: SparkSession,
    lines: str,
    lookup: str,
    typed_rows: str,
    quarantine: str,
    target: str,
) -> None:
    """Run the historical job on QA extracts in place of the ledger and the accounts."""
    lookup_df = read_lookup(spark, lookup)
    qa_df = load_qa(spark, lines, typed_rows, quarantine)
    Table(spark, target, FEATURES).append(
        historical.compute_extract_features(qa_df, lookup_df)
    )


def load_lookup(spark: SparkSession, lines: str, quarantine: str) -> DataFrame:
    """Parse a lookup file using its header and quarantine malformed lines.

    Returns the accepted rows with their line numbers.
    """
    records_df = materialize(
        parse_lookup_records(read_lines(spark, lines, LOOKUP_LINES))
    )
    Table(spark, quarantine, LOOKUP_QUARANTINE_SCHEMA).append(
        records_df.where(validation_status() == "rejected")
    )
    return records_df.where(validation_status() == "accepted").select(
        "line_no", *LOOKUP.names
    )


def export_sample(
    spark: SparkSession,
    inputs: Inputs,
    target: str,
    per_cohort: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample accounts from each monthly cohort and export them for manual review.

    Creates the directory ``target`` with their transactions as QA extracts in ``transactions.csv``
    and their features in ``features.csv``. Returns the sampled accounts.
    """
    portfolio = inputs.read(spark, columns=HISTORY_LEDGER)
    sample_df = materialize(
        sample_accounts_by_cohort(historical.features(portfolio), per_cohort, seed)
    )
    sampled_accounts_df = sample_df.select(
        "account_id", col("draw_number").alias(QA_HEADER[0])
    ).join(portfolio.accounts, "account_id", "left")
    transactions_df = skew_safe_join(
        portfolio.ledger, materialize(sampled_accounts_df), ["account_id"]
    )
    write_csv(
        transactions_df.select(*QA_HEADER).hint("rebalance", "account_id"),
        f"{target}/transactions.csv",
    )
    write_csv(sample_df.select(FEATURES.names), f"{target}/features.csv")
    return sample_df.select(
        "cohort_month", "draw_number", "account_id", "cohort_accounts"
    )
