"""Pipeline stages that turn raw documents into token IDs, and a runner that applies them in order.

Each stage takes a Spark session, the documents and the corpus directory. All stages except the last
preserve their input columns, regardless of name. Null and empty texts pass the filters and produce
no tokens, nulls in other columns have no effect, texts are never truncated, and empty input gives
empty output. Duplicate rows are treated identically, except that near-duplicate removal keeps one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, size, struct, when

from weekone.llm import bpe, decontamination, minhash, toxicity
from weekone.llm.boilerplate import WHITE_SPACE, remove_boilerplate
from weekone.llm.inputs import load_default_vocabulary, read_corpus_table
from weekone.scratch import new_scratch_path
from weekone.sources.folders import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``data_dir``."""
    training_tables = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_tables))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove each cross-site line from all but its first document, and drop documents this empties.

    The first occurrence is kept so that one copy of a widely copied article stays intact.
    ``n_chars`` is updated to match the cleaned text.
    """
    packed = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("row")
    )
    cleaned = remove_boilerplate(packed, keep_first=True)
    is_modified = col("removed_lines") > 0
    filtered = cleaned.where(~is_modified | (btrim("text", lit(WHITE_SPACE)) != ""))
    updated_cols = {
        "text": col("text"),
        "n_chars": when(is_modified, length("text")).otherwise(col("row.n_chars")),
    }
    return filtered.select(
        [
            updated_cols.get(name, filtered["row"][name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Uses five-word shingles and a similarity threshold of 0.8. Identical rows are kept once.
    """
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens``, and digests of IDs and decoded text."""
    tokens = bpe.round_trip(
        docs, load_default_vocabulary(), keep=["doc_id", "lang", "source"]
    )
    return tokens.withColumn("n_tokens", size("token_ids").cast("long"))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None,
) -> DataFrame:
    """Run the named stages on the documents in ``data_dir``, writing each output to ``work_dir``.

    If ``work_dir`` is None, a new path in the checkpoint directory is used. Each output is
    committed atomically, and reruns skip stages whose output already exists, so different input
    documents require a different ``work_dir``.
    """
    outputs = Folder(spark, work_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        if not outputs.has(name):
            with outputs.staging() as staging:
                stage(spark, docs, data_dir).write.parquet(f"{staging}/rows")
                outputs.adopt(f"{staging}/rows", name)
        docs = spark.read.parquet(outputs / name)
    return docs
