"""Queries that run each operator on the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, size

from weekone.llm import (
    bpe,
    decontamination,
    extraction,
    minhash,
    pitman_yor,
    toxicity,
    warc,
)
from weekone.llm.boilerplate import remove_boilerplate
from weekone.llm.inputs import load_default_vocabulary, read_corpus_table
from weekone.llm.jaccard import Threshold, jaccard_groups
from weekone.llm.phrases import find_collocations
from weekone.llm.quality import calibrate_rules, evaluate_quality
from weekone.llm.runs import find_runs
from weekone.llm.sharding import HashRing, assign_shards
from weekone.scratch import materialize, new_scratch_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over four-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return minhash.near_duplicate_groups(documents, minhash.Similarity(shingle_words=4))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to new WARC archives, read them back and merge their capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.capture_histories(warc.read_captures(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "visit",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold(4) == 2
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    model = toxicity.fit_toxicity(documents, train_labels)
    scores_df = toxicity.score_toxicity(documents, model, keep=["doc_id"])
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts_df = extraction.extract_text(pages, keep=["page_id", "url"])
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_boilerplate(documents.select("doc_id", "source", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and locate the most complete match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(documents, benchmark_items)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using corpus-calibrated bands."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(documents, calibrate_rules(documents)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "ratio",
        "n_chunks",
        "repetitive_chunks",
        "incompressible_chunks",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokens_df = bpe.round_trip(
        documents, load_default_vocabulary(tokenizer_dir), keep=["doc_id"]
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return tokens_df.select("doc_id", n_tokens, "ids_sha256", "decoded_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores_df = pitman_yor.score_documents(documents, trained_on=_fold(5) != 1)
    flagged_df = scores_df.withColumn("trained_on", ~col("trained_on"))
    return flagged_df.withColumnRenamed("trained_on", "held_out")


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, with its stored size and checksum.

    The balancing policy (``law``) is ``rows``: shard row counts differ by at most one. Overflow
    depends on all rows rather than on the id alone, so ``grown_shard`` is left null. Null text is
    treated as zero bytes.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    # Shard assignment takes several passes, so materialize first to avoid rescanning the texts.
    assigned_df = assign_shards(materialize(documents), HashRing(shards))
    return assigned_df.withColumn("grown_shard", lit(None).cast("int"))


def repeating_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words, and its text with those runs collapsed."""
    return find_runs(read_corpus_table(spark, data_dir, "documents"), keep=["doc_id"])


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at an exact Jaccard threshold of 0.9 over three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_groups(documents, Threshold(shingle_words=3, percent=90))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the
    weakest split, and ``n`` is the language's total word count.
    """
    collocations_df = find_collocations(read_corpus_table(spark, data_dir, "documents"))
    column_mapping = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return collocations_df.withColumnsRenamed(column_mapping)


def _fold(folds: int) -> Column:
    """Assign each row to a fold by hashing ``doc_id``. Null ids go to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary")) % folds
