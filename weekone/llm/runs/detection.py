"""Find all runs (maximal repetitions) in each text using Lyndon roots.

A *run* is a span of words that is at least twice as long as its smallest *period* and cannot be
extended in either direction. One rotation of its period is a Lyndon word, its *root*. By the runs
theorem of Bannai et al., the root is the longest Lyndon word at its position under either the
symbol order or its inverse, so each position has two candidates. Candidates are extended to the
right with the text's suffix tree, and to the left with that of the reversed text.

Each task processes batches of about one megabyte of text, and no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, size, struct, when

from weekone.llm.common.arrays import lengths_to_offsets, to_list_array
from weekone.llm.common.tasks import annotate
from weekone.llm.common.words import Words
from weekone.llm.runs.suffix_trees import TERMINATOR, SuffixTrees

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass(frozen=True)
class RunRules:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


def find_runs(
    documents: DataFrame,
    rules: RunRules = RunRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns computed from each row's ``text``.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based ``start``,
    a ``length`` and a ``period``, all in words. Runs may overlap, and are sorted by start and then
    by period. ``collapsed`` drops the words after the first period of each run and joins the rest
    with single spaces.

    Null or empty text has no runs and collapses to an empty string. Each row is processed
    independently and in full, using about 400 bytes of memory per word, so null ids and duplicate
    rows need no special handling. The result includes the ``keep`` columns, by default all input
    columns that the new ones do not replace. Empty input returns no rows.
    """
    return annotate(
        documents,
        lambda texts: _detect_and_collapse_runs(texts, rules),
        _RESULT_SCHEMA,
        keep,
    )


def collapse_runs(documents: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Collapse ``text`` in rows where ``find_runs`` finds a run, leaving all else unchanged."""
    runs_df = find_runs(
        documents.select("text", struct("*").alias("row")), rules, keep=["row"]
    )
    text = when(size("runs") > 0, col("collapsed")).otherwise(col("row.text"))
    return runs_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def strongest_run(runs: Column) -> Column:
    """Return the run with the most repetitions (the first on a tie), or null if there are none."""

    def pick_stronger(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_stronger)


def _detect_and_collapse_runs(texts: pa.Array, rules: RunRules) -> tuple:
    words = Words.between_spaces(texts)
    tokens = words.strings()
    symbols = np.insert(
        tokens.dictionary_encode().indices.to_numpy() + 1, words.bounds[1:], TERMINATOR
    )
    positions, lengths, periods = find_maximal_repetitions(symbols, rules)
    text_ids = np.searchsorted(np.flatnonzero(symbols == TERMINATOR), positions)
    word_indices = positions - text_ids

    starts = word_indices - words.bounds[text_ids]
    runs = pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS)
    start_counts, end_counts = (
        np.bincount(word_indices + offset, minlength=len(tokens) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    return (
        words.counts,
        to_list_array(runs, np.searchsorted(text_ids, np.arange(len(texts) + 1))),
        pc.binary_join(
            to_list_array(
                tokens.filter(keep_mask), lengths_to_offsets(keep_mask)[words.bounds]
            ),
            " ",
        ),
    )


def find_maximal_repetitions(symbols: np.ndarray, rules: RunRules) -> np.ndarray:
    """Return the starts, lengths and periods of all runs as the three rows of an array.

    ``symbols`` holds concatenated texts, each ending with ``TERMINATOR``.
    """
    trees = SuffixTrees(symbols)
    text_ids = lengths_to_offsets(symbols == TERMINATOR)
    roots, periods = _lyndon_roots(trees.visits, text_ids)
    lengths = periods + trees.common_lengths(roots, roots + periods)

    # Report each run only at its first root, where the left extension is shorter than one period.
    is_candidate = lengths + periods > rules.least_length(periods)
    roots = roots[is_candidate]
    periods = periods[is_candidate]
    lengths = lengths[is_candidate]
    left_lengths = _common_suffix_lengths(symbols, text_ids, roots, roots + periods)
    is_run = (left_lengths < periods) & (
        left_lengths + lengths >= rules.least_length(periods)
    )
    runs = np.stack((roots - left_lengths, left_lengths + lengths, periods))[:, is_run]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _lyndon_roots(
    ranks: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the longest Lyndon word at each position, under both orders.

    Each one ends at the next smaller suffix. Those that include their text's terminator cannot
    repeat and are dropped.
    """
    ends = np.concatenate([_next_smaller(order.tolist()) for order in (ranks, -ranks)])
    roots = np.tile(np.arange(len(ranks)), 2)
    in_same_text = text_ids[roots] == text_ids[ends]
    return roots[in_same_text], (ends - roots)[in_same_text]


def _next_smaller(ranks: list[int]) -> list[int]:
    count = len(ranks)
    next_indices = [count] * count
    for index in range(count - 2, -1, -1):
        rank, candidate = ranks[index], index + 1
        while candidate < count and ranks[candidate] > rank:
            candidate = next_indices[candidate]
        next_indices[index] = candidate
    return next_indices


def _common_suffix_lengths(
    symbols: np.ndarray,
    text_ids: np.ndarray,
    positions: np.ndarray,
    other_positions: np.ndarray,
) -> np.ndarray:
    """Count matching symbols before each pair of positions, using reversed-text suffix trees."""
    if not len(positions):
        return positions
    in_queried_text = np.isin(text_ids[:-1], text_ids[positions])
    # Reversing puts each terminator before its text, so rotate left by one to move it to the end.
    trees = SuffixTrees(np.roll(symbols[in_queried_text][::-1], -1))
    reversed_positions = in_queried_text.sum() - np.cumsum(in_queried_text)
    return trees.common_lengths(
        reversed_positions[positions], reversed_positions[other_positions]
    )
