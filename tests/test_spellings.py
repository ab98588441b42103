"""Tests for date format detection. The malformed values and lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support.build import write_parquet
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.worked import MARCH, march
from weekone.functions.spellings import COMMON_DATE_FORMATS, parse_date_with_format
from weekone.jobs import files, queries
from weekone.schemas import QA_LINES
from weekone.sources.columns import create_single_column_df
from weekone.sources.records import QA_HEADER

VALID_DATE_CASES = {
    "2024-02-29": {"yyyy-MM-dd": date(2024, 2, 29)},
    "1582-10-10": {"yyyy-MM-dd": date(1582, 10, 10)},
    "0001-01-01 23:59:59": {"yyyy-MM-dd HH:mm:ss": date(1, 1, 1)},
    "2024-03-10 02:30:00": {"yyyy-MM-dd HH:mm:ss": march(10)},
    "3/04/2024": {"M/d/yyyy": march(4), "d/M/yyyy": date(2024, 4, 3)},
    "13/3/2024": {"d/M/yyyy": march(13)},
    "9999/12/31": {"yyyy/M/d": date.max},
    "20240301": {"yyyyMMdd": MARCH},
    "01 mAR 2024": {"d MMM yyyy": MARCH},
}
INVALID_DATE_STRINGS = [
    *(
        "2023-02-29",
        "1900-02-29",
        "0000-01-01",
        "2024-3-01",
        "12024-03-01",
        "2024-00-01",
    ),
    *(
        " 2024-03-01",
        "2024-03-01 ",
        "2024-03-01 24:00:00",
        "2024-03-01 12:00:60",
        "２０２４-03-01",
    ),
    *(
        "3/1/24",
        "003/1/2024",
        "0/1/2024",
        "2024031",
        "1 March 2024",
        "1 Mrz 2024",
        "1 ſep 2024",
    ),
]


def make_qa_line(transaction_date: str, date_open: str = "") -> str:
    return f'"x, y",007,{transaction_date},$1,{date_open},,1,1,1,5411,D '


def test_date_parsing_requires_exact_format_match(shuffling_spark):
    cells_df = create_single_column_df(
        shuffling_spark,
        "cell",
        [*VALID_DATE_CASES, *INVALID_DATE_STRINGS, "2024-03-01\n"],
    )

    parsed_df = cells_df.select(
        "cell",
        *(parse_date_with_format(col("cell"), fmt) for fmt in COMMON_DATE_FORMATS),
    )

    for cell, *dates in parsed_df.collect():
        assert dates == [
            VALID_DATE_CASES.get(cell, {}).get(fmt) for fmt in COMMON_DATE_FORMATS
        ]


@pytest.mark.parametrize(
    "spelling", ["yyyy-MM", "yy-MM-dd", "d/d/M/yyyy", "yyyy-MM-ddTHH"]
)
def test_rejects_format_that_does_not_identify_a_single_date(spark, spelling):
    with pytest.raises(ValueError, match="spelling"):
        parse_date_with_format(col("cell"), spelling)


def test_format_detection_matches_reference_sql_with_one_file_per_edge_case(
    worked, tmp_path
):
    lines = [
        (line_id, cell, make_qa_line(cell))
        for line_id, cell in enumerate([*VALID_DATE_CASES, *INVALID_DATE_STRINGS])
    ]

    actual = worked(queries.date_spelling_detection, [], tables={"qa_lines": lines})

    assert_same_rows(
        actual, run_reference_sql("date_spelling_detection", str(tmp_path))
    )


def test_uses_best_matching_format_per_file_and_column(spark, tmp_path):
    lines_by_file = {
        "eu": [
            make_qa_line("4/3/2024", "1/2/2024"),
            make_qa_line('"13/3/2024"'),
            make_qa_line("3/4/2024", "never"),
        ],
        "us": [
            make_qa_line("3/4/2024"),
            make_qa_line("3/13/2024"),
            make_qa_line("3/13/2024"),
            make_qa_line("13/3/2024"),
        ],
        "broken": [
            ",".join(QA_HEADER),
            "",
            make_qa_line("2024-03-01") + ",",
            make_qa_line('2024-03-01"'),
        ],
    }
    file_lines = [
        (file_name, line)
        for file_name in lines_by_file
        for line in lines_by_file[file_name]
    ]
    lines_path = write_parquet(
        tmp_path / "l.parquet",
        [(line_id, *row) for line_id, row in enumerate(file_lines)],
        QA_LINES,
    )

    detected_formats = files.convert_dates(
        spark, lines_path, f"{tmp_path}/rows", f"{tmp_path}/bad"
    )

    open_date = date(2024, 1, 2)
    assert_same_rows(
        detected_formats,
        [
            (
                "eu",
                "transaction_date",
                "d/M/yyyy",
                False,
                3,
                3,
                march(4),
                date(2024, 4, 3),
            ),
            ("eu", "date_open", "M/d/yyyy", True, 2, 1, open_date, open_date),
            ("us", "transaction_date", "M/d/yyyy", False, 4, 3, march(4), march(13)),
            ("us", "date_open", None, False, 0, 0, None, None),
        ],
    )
    expected_dates = [
        (0, 4, open_date),
        (1, 13, None),
        (3, 4, None),
        (4, 13, None),
        (5, 13, None),
    ]
    trailing_fields = None, "1", "1", "1", "5411", "D "
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows").select("line_id", *QA_HEADER),
        [
            (line_id, "x, y", "007", march(day), "$1", date_open, *trailing_fields)
            for line_id, day, date_open in expected_dates
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("line_id", "reason"),
        [
            (2, "bad_date_open"),
            (6, "bad_transaction_date"),
            (9, "wrong_cell_count"),
            (10, "broken_quoting"),
        ],
    )


def test_accepts_custom_header_and_date_formats(spark, tmp_path):
    (tmp_path / "due.csv").write_text("DATE,DueDate\n1.3.2024T09,1.3.2024T09\n")
    paths = f"{tmp_path}/due.csv", f"{tmp_path}/rows", f"{tmp_path}/bad"

    files.convert_dates(spark, *paths, ["d.M.yyyy'T'HH"], ["DATE", "DueDate"])

    converted_df = spark.read.parquet(f"{tmp_path}/rows")
    assert_same_rows(converted_df.select("DATE", "DueDate"), [("1.3.2024T09", MARCH)])
