"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from weekone.sources.columns import create_literal_df
from weekone.statements import render_statement

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprstvz" for vowel in "aeiou"]


def generate_words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with synthetic words."""
    words = text.split()
    for index, word in zip(
        Random(seed).sample(range(len(words)), num_edits),
        generate_words(num_edits, seed),
    ):
        words[index] = word
    return " ".join(words)


def form(seed: int, num_fields: int = 20) -> str:
    """Fill a fixed template in which every tenth word is a field with one of three values."""
    rng = Random(seed)
    words = generate_words(10 * num_fields, 0)
    words[5::10] = [f"field{index}{rng.choice('abc')}" for index in range(num_fields)]
    return " ".join(words)


def assign_random_ids(texts: list[str | None]) -> dict[int, str | None]:
    return dict(zip(Random(0).sample(range(-50, 5000), len(texts)), texts))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "a\x00b \x1c \x85 no break ÄÖ İß 漢字 🙂 end",
    "line\nline\n\n \nline\r\nline",
    "x" * 70_000,
    f"{'y' * 64}a {'y' * 64}b {'y' * 63} {'y' * 8} {'y' * 9} {'y' * 16}",
    prose(200_000, 1),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def create_indexed_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def add_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Append literal columns, each with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run a named SQL statement in DuckDB against the corpus in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for view in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return connection.sql(render_statement(name)).to_arrow_table()
