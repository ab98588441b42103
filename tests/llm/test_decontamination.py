"""Test decontamination on synthetic benchmark items: exact copies, slot variants and clean text."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, when

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_indexed_df,
    prose,
    table,
    add_extra_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_text
from weekone.llm import queries
from weekone.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from weekone.llm.decontamination.templates import tokenize_texts
from weekone.llm.inputs import read_corpus_table

ITEMS_SCHEMA = "item_id long, text string"

QUESTION_TEMPLATE = (
    "{} walks {} to the market and buys {} apples there. On the way home {} meets {} and hands"
    " over {} of the apples, which {} eats at once. How many apples does {} have left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3 km", 12, "Alice", "Bob", 5, "Bob", "Alice"
)


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    benchmark_df = read_corpus_table(spark, sample_dir, "benchmark")
    items = [row.text for row in benchmark_df.collect()]
    documents_df = read_corpus_table(spark, sample_dir, "documents")

    rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .join(documents_df, "doc_id")
        .collect()
    )

    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    normalized_items = list(map(normalize, items))
    assert len(rows) == documents_df.count()
    assert any(row.contaminated for row in rows)
    for row in rows:
        if row.contaminated:
            assert any(
                normalize(row.text[row.start : row.end]) in item
                for item in normalized_items
            )
        else:
            assert not any(item in row.text for item in items)


def test_numbers_names_and_units_normalize_to_placeholders():
    texts = ["Mary Ann ran 3.5 km", "Émile ran twenty-five miles", "The dog ran 3 laps"]

    template, _ = tokenize_texts(pa.array(texts))

    first, second, third = (
        template.shapes[template.owners == n].tolist() for n in range(3)
    )
    assert first == second
    assert len(first) == 4
    assert [shape in first for shape in third] == [False, False, True, True, False]


def test_flags_variants_only_when_slot_bindings_are_consistent(shuffling_spark):
    variant = QUESTION_TEMPLATE.format(
        "Zoë Li", "2.5 miles", "ten", "Zoë Li", "Raj", 4, "Raj", "Zoë Li"
    )
    inconsistent_slots = QUESTION_TEMPLATE.format(
        "Ann", "3 km", 9, "Ben", "Cy", 4, "Dee", "Eve"
    )
    merged_slots = QUESTION_TEMPLATE.format(
        "Ann", "7 km", 7, "Ann", "Ann", 7, "Ann", "Ann"
    )
    passages = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.replace(" ", "\n "),
        variant,
    ]
    prefix = f"«é» {prose(30, 1)} "
    texts = [
        f"{prefix}{passage} {prose(30, 2)}"
        for passage in [*passages, inconsistent_slots, merged_slots]
    ]

    flags_df = flag_contaminated(
        create_indexed_df(shuffling_spark, texts),
        table(shuffling_spark, [(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA),
    )

    expected_leaks = [
        (n, True, 1, 7, len(prefix), len(prefix + passage) - 1, 1.0, passage == variant)
        for n, passage in enumerate(passages)
    ]
    assert_same_rows(
        flags_df, [*expected_leaks, *((n, False, 0, *[None] * 5) for n in (4, 5))]
    )


def test_leak_requires_minimum_overlap_with_item(spark):
    long_item = generate_words(60, 3)
    short_item = generate_words(5, 4)
    items = [long_item, short_item, generate_words(4, 5), list(map(str, range(20)))]
    contaminated = [
        long_item[20:33],
        [*long_item[:25], "inserted", *long_item[25:]],
        ["x", *short_item],
        *items[2:],
    ]
    clean = [
        long_item[20:32],
        short_item[:4],
        items[2][:3],
        list(map(str, range(50, 90))),
        long_item[::-1],
    ]

    flags_df = flag_contaminated(
        create_indexed_df(spark, [", ".join(words) for words in contaminated + clean]),
        table(spark, enumerate(", ".join(words) for words in items), ITEMS_SCHEMA),
    )

    expected = enumerate([True] * len(contaminated) + [False] * len(clean))
    assert_same_rows(flags_df.select("doc_id", "contaminated"), expected)


def test_detects_short_unspaced_and_slot_heavy_items_without_false_positives(spark):
    cases = [
        (
            "Who wrote Moby Dick?",
            "Quiz: who wrote Moby Dick?",
            "Who wrote Oliver Twist?",
        ),
        ("中国的首都是哪里？", "请问中国的首都是哪里呢", "法国的首都是哪里？"),
        ("Paris", "paris.", "She lives in Paris."),
        (
            "Alice ran 5 km in 20 minutes, Bob ran 8 km in 35 minutes",
            "Carol ran 1 mile in 9 minutes, Dan ran 3 miles in 30 minutes",
            "Carol ran 1 mile in 9 minutes, Carol ran 1 km in 1 hour",
        ),
        (
            "Convert 5 km to miles and 3 kg to pounds",
            "Convert 7 feet to meters and 2 ounces to grams",
            "Drive 5 km to town and 3 km to school",
        ),
        (
            "Water is the most common substance found on the surface of the planet",
            "WATER is the most common substance found on the surface of the planet.",
            "Sand is the most common substance found on the beach",
        ),
        (
            "Water is a clear liquid above 0 degrees",
            "Gin is a clear liquid above 9 degrees",
            "Gin",
        ),
        ("Iron is a grey metal", "Iron is a grey metal", "Lead is a grey metal"),
    ]
    items, contaminated, clean = zip(*cases)
    benchmark_df = table(spark, enumerate(items), ITEMS_SCHEMA)

    flags_df = flag_contaminated(
        create_indexed_df(spark, contaminated + clean), benchmark_df
    )

    expected = enumerate([*range(len(items)), *[None] * len(clean)])
    assert_same_rows(flags_df.select("doc_id", "item_id"), expected)


def test_shared_instruction_causes_no_false_or_duplicate_matches(spark):
    instruction, count = prose(15, 1), 300
    items = [f"{instruction} {prose(20, seed)}" for seed in range(1000, 1000 + count)]
    unrelated = [
        f"{instruction} {prose(20, seed)}" for seed in range(2000, 2000 + count)
    ]

    leaks_df = find_leaks(
        create_indexed_df(spark, items + unrelated),
        table(spark, enumerate(items), ITEMS_SCHEMA),
    )

    assert_same_rows(
        leaks_df.select("document.doc_id", "item_id"), [(n, n) for n in range(count)]
    )


def test_leaks_match_reference_implementation(spark):
    rng = Random(0)
    slot_values = {
        "#": ["3", "4.5", "ten", "7"],
        "@": ["Ann", "Bo Li", "Çem"],
        "%": ["km", "mile", "kms"],
    }

    def fill_template(template: list[str]) -> str:
        return " ".join(
            rng.choice(slot_values.get(token, [token])) for token in template
        )

    def generate_template(length: int) -> list[str]:
        return rng.choices([*generate_words(12, 0), "so.", "漢字", *"##@@%"], k=length)

    prefixes = [generate_template(12), generate_template(9), [], []]
    bodies = [
        generate_template(rng.choice([1, 3, 5, 7, 10, 16, 30])) for _ in range(25)
    ]
    templates = [rng.choice(prefixes) + body for body in bodies * 2] + [
        prefixes[0],
        ["ha"] * 20,
    ]
    items = [fill_template(template) for template in templates]
    passages = [*items, *map(fill_template, templates * 2), *map(fill_template, bodies)]
    texts = [
        f"{fill_template(generate_template(n % 3))} {text[n % 4 * 3 :]}"
        for n, text in enumerate(passages)
    ]

    leaks_df = find_leaks(
        create_indexed_df(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )

    actual_df = leaks_df.select(
        "document.doc_id", "item_id", "reparameterised"
    ).distinct()
    expected = plain.leaks(texts, items)
    assert sum(is_variant for *_, is_variant in expected) > 10
    assert_same_rows(actual_df, expected)


def test_skewed_passage_uses_salted_join(shuffling_spark):
    item = prose(8, 6)
    text_col = when(col("id") % 3 == 0, f"{prose(5, 7)} {item}").otherwise(prose(13, 8))
    documents_df = shuffling_spark.range(9000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )

    flags_df = flag_contaminated(
        documents_df, table(shuffling_spark, [(1, item)], ITEMS_SCHEMA)
    )

    assert "salt" in get_plan_text(flags_df)
    assert_same_rows(
        flags_df.select("doc_id", "contaminated"),
        [(n, n % 3 == 0) for n in range(9000)],
    )


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
    ]
    contaminated = [
        (50, f"{EDGE_CASE_TEXTS[-1]} {ORIGINAL_QUESTION}"),
        (None, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "clean"), (50, "clean"), (50, "clean")]
    extra_cols = ("row", "document", "item_id", "contaminated")
    documents_df = add_extra_columns(table(spark, contaminated + clean), *extra_cols)
    benchmark_df = add_extra_columns(
        table(spark, items, ITEMS_SCHEMA), "window", "doc_id"
    )

    assert_same_rows(
        flag_contaminated(documents_df, benchmark_df).select("doc_id", "n_items"),
        [(doc_id, 2) for doc_id, _ in contaminated]
        + [(doc_id, 0) for doc_id, _ in clean],
    )
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df),
        [(*row, *extra_cols) for row in clean],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    rows = [(1, ORIGINAL_QUESTION)]

    assert (
        drop_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA)).count()
        == 1
    )
    assert (
        flag_contaminated(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).count()
        == 0
    )
