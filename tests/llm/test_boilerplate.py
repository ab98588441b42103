"""Test cross-site boilerplate removal against exact distinct site counts."""

from random import Random

from pyspark.sql.functions import hll_sketch_estimate

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    table,
    add_extra_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_text
from weekone.llm import boilerplate, queries
from weekone.llm.boilerplate import remove_boilerplate

SITE_TEXTS_SCHEMA = "doc_id long, source string, text string"


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    cleaned_df = queries.texts_without_boilerplate(spark, sample_dir)

    assert_same_rows(
        cleaned_df, run_reference_sql("texts_without_boilerplate", sample_dir)
    )
    assert cleaned_df.where("removed_lines > 0").count() > 0
    assert not any(
        operator in get_plan_text(cleaned_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_threshold_counts_distinct_sites_not_occurrences(shuffling_spark):
    rows = [
        (1, "a", "footer\nown\n\ntwo sites\nfooter"),
        (2, "b", " footer\r\n\ntwo sites"),
        (2, "b", " footer\r\n\ntwo sites"),
        (3, "c", "footer"),
        (3, "c", "other text\n\nFooter\nfooter"),
        (None, None, "two sites\nfooter\n"),
        (4, "a", "\n".join(["footer", "one site"] * 30_000)),
        *((10 + index, "d", text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    ]

    cleaned_df = remove_boilerplate(
        table(shuffling_spark, rows, SITE_TEXTS_SCHEMA), min_sites=3
    )

    assert_same_rows(cleaned_df, plain.without_boilerplate(rows, 3))


def test_lines_near_threshold_are_counted_exactly(spark):
    rng = Random(0)
    lines_by_site = [[] for _ in range(1500)]
    for line_id, num_sites in enumerate([100, 1400, *[799, 800] * 15]):
        for site in rng.sample(range(1500), num_sites):
            lines_by_site[site].append(f"line {line_id}")
    rows = [
        (site, f"site {site}", "\n".join(lines))
        for site, lines in enumerate(lines_by_site)
    ]
    documents_df = table(spark, rows, SITE_TEXTS_SCHEMA)
    sketches_df = boilerplate.build_site_sketches(
        boilerplate.explode_document_lines(documents_df)
    )

    assert sketches_df.where(~hll_sketch_estimate("sketch").isin(799, 800)).count() > 10
    assert_same_rows(
        remove_boilerplate(documents_df, 800), plain.without_boilerplate(rows, 800)
    )


def test_merges_sketches_from_two_crawls(spark):
    crawls = [[(5, "a", "x"), (6, "b", "x")], [(4, "b", "x"), (7, "c", "x")]]
    first_df, second_df = (
        boilerplate.build_site_sketches(
            boilerplate.explode_document_lines(table(spark, rows, SITE_TEXTS_SCHEMA))
        )
        for rows in crawls
    )

    merged_df = boilerplate.merge_sketches(first_df.unionByName(second_df))

    assert_same_rows(
        merged_df.select(hll_sketch_estimate("sketch"), "first_doc_id"), [(3, 4)]
    )


def test_keep_first_preserves_first_document_and_extra_columns(spark):
    rows = [(7, "a", "copied\nnews"), (5, "b", "copied"), (None, "c", "copied")]
    extra_cols = ("row", "document", "lines", "removed", "site")
    documents_df = add_extra_columns(
        table(spark, rows, SITE_TEXTS_SCHEMA), *extra_cols, "removed_lines"
    )

    assert_same_rows(
        remove_boilerplate(documents_df, min_sites=2, keep_first=True),
        [
            (7, "a", "news", *extra_cols, 1),
            (5, "b", "copied", *extra_cols, 0),
            (None, "c", "", *extra_cols, 1),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [], SITE_TEXTS_SCHEMA)).count() == 0


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    rows = [(1, "a", "x"), (2, "b", "x" + "\ny" * 300_000)]

    cleaned_df = remove_boilerplate(table(spark, rows, SITE_TEXTS_SCHEMA), min_sites=2)

    assert cleaned_df.where("text LIKE 'y%'").count() == 1
