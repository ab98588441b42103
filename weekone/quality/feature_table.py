"""Validate an incrementally appended feature table before a model reads it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from weekone.functions.labels import first_matching_label
from weekone.schemas import FEATURES, MONEY


def find_duplicate_accounts(features: DataFrame) -> DataFrame:
    """Return accounts with multiple feature rows, which would cause join fan-out.

    ``kind`` is ``copies`` for identical rows (e.g. after a rerun), ``conflicting`` for different
    values in the same week (e.g. a backfill of an incomplete week), and otherwise ``several_weeks``.
    """
    versions = features.groupBy(FEATURES.names).agg(count("*").alias("copies"))
    first_week = F.min("seventh_tran_date")
    last_week = F.max("seventh_tran_date")
    kind_conditions = {
        "copies": count("*") == 1,
        "conflicting": first_week == last_week,
    }
    return (
        versions.groupBy("account_id")
        .agg(
            first_matching_label(kind_conditions, otherwise="several_weeks").alias(
                "kind"
            ),
            F.sum("copies").alias("stored_rows"),
            count("*").alias("versions"),
            first_week.alias("first_week_end"),
            last_week.alias("last_week_end"),
            (F.max("fwamtprch") - F.min("fwamtprch"))
            .cast(MONEY)
            .alias("amount_spread"),
            (F.max("fwnumthigh") - F.min("fwnumthigh")).alias("count_spread"),
        )
        .where("stored_rows > 1")
    )
