"""Join per-document decisions back to documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

from weekone.operators.joins import fits_broadcast
from weekone.scratch import materialize


def document_key() -> Column:
    """Return the non-null ``document`` join key, equal for rows with the same id and text."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents, nested in a ``row`` struct, to at most one decision per ``document`` key.

    Nesting avoids name collisions between the caller's columns and the decision columns. Document
    text is shuffled only if the decisions are too large to broadcast.
    """
    decisions = materialize(decisions)
    if fits_broadcast(decisions):
        decisions = broadcast(decisions)
    keyed_df = documents.select(document_key(), struct("*").alias("row"))
    return keyed_df.join(decisions, "document", how)
