"""Column expressions that map named conditions to report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(otherwise)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
