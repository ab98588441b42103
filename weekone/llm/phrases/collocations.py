"""Collocation extraction: find frequent phrases whose parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from weekone.llm.phrases.counting import frequent_phrases
from weekone.llm.phrases.parsing import Parsing
from weekone.operators.joins import salted_join
from weekone.operators.ranks import running_totals

_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationRules:
    """Thresholds for selecting collocations.

    A phrase must occur at least ``min_count`` times. It is dropped as a fragment if a longer
    frequent phrase contains it and has at least ``fragment_percent`` percent of its count.
    ``top`` limits the number of results per language; None means no limit.
    """

    min_count: int = 30
    fragment_percent: int = 80
    top: int | None = 2000


def find_collocations(
    documents: DataFrame,
    rules: CollocationRules = CollocationRules(),
    parsing: Parsing = Parsing(),
) -> DataFrame:
    """Return the ``lang``, ``rank``, ``phrase``, ``count`` and ``score`` of each collocation.

    The score is the Dice coefficient, in integer millionths, of the phrase's lowest-scoring two-way
    split (the first one on a tie). ``left_count`` and ``right_count`` are the counts of the two
    parts, and ``lang_words`` is the language's total word count. Ranks start at 1 within each
    language, ordered by score descending, count descending, then the phrase's bytes.

    Only ``lang`` and ``text`` are read, and texts are never truncated. A null text is treated as
    empty and a null language as ``und``. Duplicate rows are all counted. Empty input returns no
    rows.
    """
    counts = frequent_phrases(documents, rules.min_count, parsing)
    is_fragment = 100 * col("host_count") >= rules.fragment_percent * col("count")
    scored = (
        _find_weakest_splits(counts)
        .join(_max_superphrase_counts(counts), _PHRASE_KEY, "left")
        .where(isnull("host_count") | ~is_fragment)
        .withColumn("phrases", lit(1))
    )
    order = [desc("score"), desc("count"), "phrase"]
    rank = col("phrases_through")
    ranked = running_totals(scored, ["lang"], order, ["phrases"])
    top_ranked = ranked if rules.top is None else ranked.where(rank <= rules.top)
    lang_totals = counts.where("n_words = 0").select(
        "lang", col("count").alias("lang_words")
    )
    metrics = ["count", "left_count", "right_count", "lang_words", "score"]
    return top_ranked.join(lang_totals, "lang").select(
        "lang", rank.alias("rank"), "phrase", *metrics
    )


def _find_weakest_splits(counts: DataFrame) -> DataFrame:
    split_pos = col("cut")
    n_words = col("n_words")
    parts = posexplode(
        array(_slice_words(split_pos), _slice_words(split_pos - n_words))
    ).alias("side", "part")
    split_parts = (
        counts.where(n_words > 1)
        .withColumn("cut", explode(sequence(lit(1), n_words - 1)))
        .select(*_PHRASE_KEY, "count", "cut", parts)
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "count AS part_count")
    left, right = (
        F.max(when(col("side") == side, col("part_count"))) for side in (0, 1)
    )
    dice = expr("2000000 * CAST(count AS DECIMAL(20)) DIV (left_count + right_count)")
    weakest = F.min(struct(dice.alias("score"), "cut", "left_count", "right_count"))
    return (
        salted_join(split_parts, part_counts, ["lang", "part"], spread_by="phrase")
        .groupBy(*_PHRASE_KEY, "count", "cut")
        .agg(left.alias("left_count"), right.alias("right_count"))
        .groupBy(*_PHRASE_KEY, "count")
        .agg(weakest.alias("weakest"))
        .select(*_PHRASE_KEY, "count", "weakest.*")
    )


def _max_superphrase_counts(counts: DataFrame) -> DataFrame:
    """Return, for each phrase, the highest count of any longer phrase that contains it.

    Only phrases that are one word longer need to be checked.
    """
    sub_length = col("n_words") - 1
    subphrase = explode(
        array(_slice_words(sub_length), _slice_words(-sub_length))
    ).alias("phrase")
    superphrase_counts = counts.where(sub_length > 1).select("lang", subphrase, "count")
    return superphrase_counts.groupBy(_PHRASE_KEY).agg(
        F.max("count").alias("host_count")
    )


def _slice_words(count: Column) -> Column:
    """Return the first ``count`` words of the phrase, or the last ``-count`` if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)
