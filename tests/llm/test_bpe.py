"""Test that BPE encoding matches tiktoken and that decoding is lossless."""

import struct
import sys
from base64 import b64encode
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    add_extra_columns,
    generate_words,
)
from tests.llm.plain import library_encoding
from tests.support.compare import assert_same_rows
from weekone.llm import bpe, queries
from weekone.llm.bpe import codec
from weekone.llm.bpe.rank_queue import RankQueue
from weekone.llm.inputs import load_default_vocabulary, read_corpus_table


def encode_text(text: str, vocabulary: bpe.Vocabulary | None = None) -> list[int]:
    encoder = codec.get_worker_codec(vocabulary or load_default_vocabulary())
    return encoder.encode(pa.array([text]))[0].as_py()


def test_query_digests_match_tiktoken(spark, sample_dir):
    def compute_digests(text: str) -> tuple:
        token_ids = library_encoding().encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    documents = read_corpus_table(spark, sample_dir, "documents").collect()

    expected = [(row.doc_id, *compute_digests(row.text or "")) for row in documents]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


@settings(database=None, deadline=None, max_examples=300, derandomize=True)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("as' \n\r\x1c\x85\xa01.")
)
def test_encoding_matches_tiktoken_for_arbitrary_text(text):
    assert encode_text(text) == library_encoding().encode_ordinary(text)


def test_pre_tokenization_matches_tiktoken_for_all_unicode_letters_and_digits():
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The "'s" suffix is one token after a letter or digit, but two after a symbol.
    text = "".join(f"{char}'s " for char in alphanumerics)

    assert encode_text(text) == library_encoding().encode_ordinary(text)


@pytest.mark.parametrize(
    "piece",
    [
        "a",
        "ab",
        " ",
        "=",
        "9",
        "漢",
        pytest.param("".join(generate_words(2000, 1)), id="mixed"),
    ],
)
def test_encoding_matches_tiktoken_for_very_long_pre_tokens(piece):
    text = (piece * 20_001)[:20_001]

    assert encode_text(text) == library_encoding().encode_ordinary(text)


def test_newly_created_lower_rank_pair_is_merged_first():
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aba",
        b"aaa",
        b"ab",
        b"aa",
        b"ba",
    ]
    lines = b"\n".join(
        b"%s %d" % (b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    vocabulary, rng = bpe.Vocabulary(lines), Random(0)
    reference_encoding = tiktoken.Encoding(
        "odd",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )

    for text in ("".join(rng.choices("ab", k=12)) for _ in range(200)):
        assert encode_text(text, vocabulary) == reference_encoding.encode_ordinary(text)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(codec, "CACHE_BYTES", 2000)

    assert encode_text(prose(500, 2)) == library_encoding().encode_ordinary(
        prose(500, 2)
    )


def test_rank_queue_always_yields_lowest_rank_and_position():
    rng = Random(1)
    queue = RankQueue(50_000)
    pending = []

    def push_random_entries(count: int) -> None:
        for _ in range(count):
            rank = rng.choice([0, 255, 256, 49_999, rng.randrange(50_000)])
            pending.append((rank, rng.randrange(100)))
            queue.push(*pending[-1])

    push_random_entries(300)
    for entry in queue.drain():
        assert entry == min(pending)
        pending.remove(entry)
        push_random_entries(rng.random() < 0.7)
    assert not pending


def test_edge_case_rows_round_trip_to_original_bytes(spark):
    vocabulary = load_default_vocabulary()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "<|endoftext|>"),
        (None, "<|endoftext|>"),
    ]
    documents_df = add_extra_columns(table(spark, rows), "token_ids", "kept", "a.b")

    decoded_df = bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary).drop(
        "token_ids"
    )

    assert_same_rows(
        decoded_df, [(*row, "kept", "a.b", (row[1] or "").encode()) for row in rows]
    )


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [64, 50_256]),
        (4, [-1]),
        (5, [64, None]),
        (6, [64, 65]),
    ]
    tokens_df = table(spark, rows, "doc_id long, token_ids array<int>")

    decoded_df = bpe.decode(tokens_df, load_default_vocabulary()).drop("token_ids")

    assert_same_rows(
        decoded_df, [(1, None), (2, b""), (3, None), (4, None), (5, None), (6, b"ab")]
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(table(spark, []), load_default_vocabulary()).count() == 0


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary(b"YQ== 0").ranks()
