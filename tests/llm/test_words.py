"""Tests for vectorized word tokenization and hashing against a regex reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from weekone.llm.common.tasks import annotate, split_batches
from weekone.llm.common.words import Words, replace_non_ascii_punctuation, hash_windows

TEXT_LISTS = st.lists(
    st.none() | st.text("ab\x00é漢 \n\t\x1c", max_size=40), max_size=6
)


def assert_one_to_one(items: list, hashes) -> None:
    assert len(items) == len(hashes)
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@settings(database=None, deadline=None)
@given(TEXT_LISTS, st.integers(1, 4))
def test_word_and_window_hashes_are_consistent_and_collision_free(texts, window_size):
    expected = [plain.words(text) for text in texts]

    words = Words.between_spaces(pa.array(["cut off", *texts], pa.string())[1:])

    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.code_points().tolist() == [
        len("".join(doc_words)) for doc_words in expected
    ]
    assert_one_to_one(
        [word for doc_words in expected for word in doc_words], words.hashes()
    )
    assert_one_to_one(
        [
            window
            for doc_words in expected
            for window in plain.sliding_windows(doc_words, window_size)
        ],
        hash_windows(words.hashes(), words.owners, window_size)[1],
    )


def test_long_words_are_hashed_without_truncation():
    hashes = Words.between_spaces(pa.array(EDGE_CASE_TEXTS)).hashes()

    assert_one_to_one(
        [word for text in EDGE_CASE_TEXTS for word in plain.words(text)], hashes
    )


def test_alphanumeric_words_split_on_unicode_punctuation():
    words = Words.alphanumeric(
        replace_non_ascii_punctuation(pa.array(["«Größe»—it's 3.5…[x_y]"]))
    )

    tokens = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]

    assert tokens == ["Größe", "it", "s", "3", "5", "x", "y"]


def test_split_batches_keeps_rows_intact():
    texts = ["a" * 5, None, "b" * 30, "", "c" * 4, "d" * 4]

    chunks = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 10)
    ]

    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk] == texts


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text deliberately contains invalid UTF-8.
    df = table(spark, [(1, "")]).selectExpr("doc_id", "string(X'61FF62') AS text")

    annotated_df = annotate(df, lambda texts: [texts], "seen string", keep=["doc_id"])

    assert annotated_df.first().seen == "a�b"
