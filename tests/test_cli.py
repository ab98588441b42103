"""Tests for the CLI, from argument parsing to job output."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tests.support import golden
from tests.support.compare import assert_same_rows
from weekone.cli.main import build_parser, main
from weekone.cli.options import build_kwargs
from weekone.rules import HISTORICAL
from weekone.schemas import FEATURES
from weekone.sources.columns import create_literal_df
from weekone.sources.inputs import Inputs
from weekone.sources.warehouse import embedded_warehouse
from weekone.streaming.feed import Feed

INPUT_ARGS = "--ledger l --accounts a --lookup k.csv"


def parse_job_arguments(spark, command: str) -> dict:
    options = build_parser().parse_args(command.split())
    return build_kwargs(options.function, options, spark)


def test_unspecified_rules_use_job_defaults(spark):
    command = f"historical {INPUT_ARGS} --target t --subtract-credits --watch-list 1 2"

    assert parse_job_arguments(spark, command) == {
        "inputs": Inputs("l", "a", "k.csv"),
        "target": "t",
        "account_cap": None,
        "rules": replace(HISTORICAL, subtract_credits=True, watch_list=(1, 2)),
    }


def test_builds_period_and_feed_from_options(spark):
    enrich_kwargs = parse_job_arguments(
        spark, f"enrich {INPUT_ARGS} --target t --period 2024-03-01 2024-03-31"
    )
    totals_kwargs = parse_job_arguments(
        spark, "stream-totals --inbox i --progress p --lookup k --target t"
    )

    assert enrich_kwargs["period"] == (date(2024, 3, 1), date(2024, 3, 31))
    assert totals_kwargs["feed"] == Feed("i", "p")


@pytest.mark.parametrize(
    "line", ["", f"daily {INPUT_ARGS}", f"daily {INPUT_ARGS} --target t --run-date 8"]
)
def test_rejects_incomplete_or_malformed_commands(spark, line):
    with pytest.raises(SystemExit, match="2"):
        parse_job_arguments(spark, line)


def test_warehouse_target_requires_connection_settings(spark):
    with pytest.raises(ValueError, match="--warehouse"):
        parse_job_arguments(spark, f"daily {INPUT_ARGS} --target warehouse:features")


def test_daily_job_writes_to_warehouse(spark, golden_data, tmp_path):
    inputs = golden_data.inputs_with_lookup_file(str(tmp_path))
    settings_path = tmp_path / "db.json"
    input_args = [
        f"--{name}={location}" for name, location in vars(inputs).items() if location
    ]
    with embedded_warehouse(spark) as warehouse:
        warehouse.create("features", create_literal_df(spark, [], FEATURES))
        settings_path.write_text(json.dumps({"url": warehouse.url, "connections": 2}))
        target_args = ["--target=warehouse:features", f"--warehouse={settings_path}"]

        main(["daily", *input_args, *target_args, "--run-date=2024-03-08"])

        assert_same_rows(
            warehouse.table("features").read_by_account(FEATURES), golden.DAILY_ROWS
        )


def test_query_prints_or_writes_results(spark, golden_data, tmp_path, capsys):
    command = ["query", "first_week_workings", "--data-dir", golden_data.folder]

    main([*command, "--account-ids", "3"])
    main([*command, "--output", f"{tmp_path}/workings"])

    assert "2024-03-06" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/workings").count() == len(
        golden.HISTORICAL_ROWS
    )
