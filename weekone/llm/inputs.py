"""Load corpus tables and the tokenizer vocabulary.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html), ``labels.parquet`` (doc_id, toxic) and
``benchmark.parquet`` (item_id, text).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from weekone.llm.bpe import Vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k byte-level BPE ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return Vocabulary.from_file(os.path.join(directory, RANK_FILE))
