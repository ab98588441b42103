"""Detect the date formats of each raw file and parse its dates accordingly.

A single value such as ``3/4/2024`` could be in March or April, but a whole column is rarely
ambiguous. A format is therefore inferred per file and column from all its values, never per value.

These functions take the output of :func:`weekone.sources.records.split_lines`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from weekone.functions.cells import is_date_column_name
from weekone.functions.labels import first_matching_label
from weekone.functions.spellings import parse_date_with_format
from weekone.operators.joins import skew_safe_join
from weekone.scratch import materialize
from weekone.sources.records import build_structure_checks


def detect_date_formats(
    records_df: DataFrame, header: Sequence[str], date_formats: Sequence[str]
) -> DataFrame:
    """Return the format that matches the most values for each file and date column.

    Ties go to the first format listed and are flagged ``ambiguous``; with no matches it is null.
    Malformed records are ignored. Only a few aggregates per file and column are shuffled.
    """
    if not date_formats or not _get_date_cells(header):
        raise ValueError(
            "there must be a candidate spelling and a column that is named for a date"
        )
    cell_structs = [
        struct(lit(name).alias("column_name"), cell.alias("cell"))
        for name, cell in _get_date_cells(header).items()
    ]
    is_well_formed = first_matching_label(build_structure_checks(header)).isNull()
    cells_df = records_df.select(
        "file_name", inline(when(is_well_formed, array(*cell_structs)))
    )
    candidates = list(enumerate(dict.fromkeys(date_formats)))
    parsed_dates = {
        f"date_{index}": parse_date_with_format(col("cell"), fmt)
        for index, fmt in candidates
    }
    format_stats = [
        struct(
            count(column).alias("fitting_cells"),
            lit(-index).alias("preference"),
            lit(fmt).alias("spelling"),
            F.min(column).alias("first_date"),
            F.max(column).alias("last_date"),
        )
        for column, (index, fmt) in zip(parsed_dates, candidates)
    ]
    best_match_count = col("best.fitting_cells")
    top_formats = F.filter(
        "tallies", lambda stats: stats["fitting_cells"] == best_match_count
    )
    return (
        cells_df.withColumns(parsed_dates)
        .groupBy("file_name", "column_name")
        .agg(count("cell").alias("filled_cells"), array(*format_stats).alias("tallies"))
        .withColumn("best", array_max("tallies"))
        .select(
            "file_name",
            "column_name",
            when(best_match_count > 0, col("best.spelling")).alias("spelling"),
            ((best_match_count > 0) & (size(top_formats) > 1)).alias("ambiguous"),
            "filled_cells",
            best_match_count,
            "best.first_date",
            "best.last_date",
        )
    )


def parse_date_columns(
    records_df: DataFrame,
    header: Sequence[str],
    date_formats: Sequence[str],
    detected_df: DataFrame,
) -> DataFrame:
    """Add a column for each field, parsing dates with the formats in ``detected_df``.

    Also add a rejection ``reason``, set if a record is malformed or a non-null date fails to parse.
    """
    format_map = map_from_entries(collect_list(struct("column_name", "spelling")))
    file_formats_df = materialize(
        detected_df.groupBy("file_name").agg(format_map.alias("chosen"))
    )
    columns = {name: get("cells", index) for index, name in enumerate(header)}
    checks = build_structure_checks(header)
    for name, cell in _get_date_cells(header).items():
        detected_format = try_element_at("chosen", lit(name))
        columns[name] = coalesce(
            *(
                when(detected_format == fmt, parse_date_with_format(cell, fmt))
                for fmt in date_formats
            )
        )
        checks[f"bad_{name}"] = cell.isNotNull() & isnull(name)
    return (
        skew_safe_join(
            records_df, file_formats_df, ["file_name"], "left", spread_by="line_id"
        )
        .withColumns(columns)
        .withColumn("reason", first_matching_label(checks))
        .drop("cells", "chosen")
    )


def _get_date_cells(header: Sequence[str]) -> dict[str, Column]:
    return {
        name: get("cells", index)
        for index, name in enumerate(header)
        if is_date_column_name(name)
    }
