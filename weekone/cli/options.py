"""Command-line options, generated from each job's signature to keep the two in sync.

Each parameter becomes an option of the same name. Dataclass parameters, such as ``Inputs`` or
``Rules``, are flattened into one option per field.
"""

import inspect
import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from inspect import Parameter
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from weekone.functions.dates import Period
from weekone.sources.inputs import CATALOG_PREFIX, Location
from weekone.sources.warehouse import Warehouse

WAREHOUSE_PREFIX = "warehouse:"

OPTION_HELP = {
    "account_cap": "trial run: only the accounts with ids below this",
    "account_dates": "how the account files spell dates, such as 'd MMM yyyy'",
    "account_ids": "only these accounts",
    "accounts": "the account table",
    "age_gate": "leave out accounts that were not used by the end of the age limit",
    "age_limit_days": "greatest account age at which use counts as early",
    "append": "add the rows to the table instead of replacing it",
    "backfill_date": "run date of the historical job",
    "baseline_before": "weeks that ended before this date form the baseline",
    "buckets": "folders among which the accounts are divided",
    "built_at": "posting time up to which the stored features are built",
    "clean": "table for the rows that pass",
    "count": "number of segments",
    "cutoff": "compact the rows dated before this day",
    "data_dir": "folder with one <table>.parquet for each table",
    "delivery_days": "posting days on which a new delivery starts",
    "distinct_lookup": "count equal lookup rows once",
    "distinct_rows": "count equal ledger rows, and equal account rows, once",
    "files_per_batch": "most files to take in one batch",
    "first_run": "first run date",
    "folds": "number of parts into which the accounts are split",
    "header": "names of the files' columns, in order",
    "highest_percent": "highest cut-off, in percent",
    "horizons": "lengths of the observation periods, in days",
    "inbox": "folder in which ledger files arrive",
    "interval": "keep running, with a batch this often, such as '5 minutes'",
    "last_run": "last run date",
    "lateness_days": "days after its date by which a row must be posted",
    "ledger": "the transactions",
    "ledger_dates": "how the ledger files spell dates, as Spark datetime patterns",
    "lines": "CSV files, or a .parquet table of their raw lines",
    "lookup": "the code lookup, as .csv or Parquet",
    "lowest_percent": "lowest cut-off, in percent",
    "max_age_months": "greatest age to which a cohort is followed",
    "may_share": "no account with a smaller share of the rows is listed",
    "model": "table that holds the model",
    "moving_anchor": "count the week from the first use after opening",
    "multiline": "allow line breaks inside cells; each file is then read by one task",
    "must_share": "every account with this share of the rows is listed",
    "new_accounts": "the new edition of the account table",
    "new_lookup": "the new edition: a CSV file, or a .parquet table of its raw lines",
    "observed_until": "last day that the ledger covers",
    "outcomes": "the account outcomes",
    "own_log": "table for this job's copy of the run log",
    "penalty": "factor on the sum of the squared weights",
    "per_cohort": "accounts to draw from each monthly cohort",
    "per_day": "accounts to list for each day",
    "period": "rewrite only the rows from the first of these dates through the second",
    "posted_before": "use only the rows posted before this time",
    "posted_from": "use only the rows posted on or after this day",
    "progress": "folder for this stream's saved progress",
    "qualifying_groups": "transaction groups that count as use of the card",
    "quality": "table for the model's quality figures",
    "quarantine": "table for the rejected rows",
    "reasons": "most reasons to name for an account",
    "rows_per_file": "most rows in one file",
    "run_date": "day of the run; the week it emits ended the day before",
    "run_dates": "dates of the daily runs, in order",
    "run_log": "the scheduler's log of daily runs",
    "seed": "fixes the random choices",
    "set_aside": "table for the rows that came too late",
    "spellings": "candidate spellings of dates, such as 'd/M/yyyy'; the first wins a tie",
    "split_date": "train on the weeks that ended before this date",
    "subtract_credits": "subtract purchase credits instead of adding them",
    "table": "a table written by one of the jobs",
    "target": "where the job writes",
    "threshold": "count of high-risk transactions that raises an alert",
    "typed_rows": "table for the accepted rows",
    "waits": "numbers of days by which the runs might be put off",
    "watch_list": "merchant category codes at which a debit counts as high-risk",
    "week_days": "calendar days in the observed period",
}


def add_options(parser: ArgumentParser, function: Callable) -> None:
    """Add an option to ``parser`` for each parameter of ``function`` after the SparkSession."""
    flat_params = [
        param
        for parameter in _get_job_parameters(function)
        for param in _flatten_parameter(parameter)
    ]
    for param in flat_params:
        required = param.default is Parameter.empty
        help_text = OPTION_HELP[param.name]
        if param.annotation == Location:
            help_text += f": a path, {CATALOG_PREFIX}TABLE or {WAREHOUSE_PREFIX}TABLE"
        if not required and isinstance(param.default, int | float | date):
            help_text += f" (default: {param.default})"
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            required=required,
            default=None if required else param.default,
            help=help_text,
            **_get_argparse_kwargs(param.annotation),
        )
    if any(param.annotation == Location for param in flat_params):
        parser.add_argument(
            "--warehouse", help="JSON file with the database's connection settings"
        )


def build_kwargs(
    function: Callable, options: Namespace, spark: SparkSession
) -> dict[str, Any]:
    """Build the keyword arguments for ``function`` from the parsed ``options``."""

    def resolve_value(parameter: Parameter) -> Any:
        if is_dataclass(parameter.annotation):
            return parameter.annotation(
                **{
                    field.name: resolve_value(field)
                    for field in _flatten_parameter(parameter)
                }
            )
        value = getattr(options, parameter.name)
        if parameter.annotation == Location and value.startswith(WAREHOUSE_PREFIX):
            return _load_warehouse(spark, options.warehouse).table(
                value.removeprefix(WAREHOUSE_PREFIX)
            )
        return tuple(value) if isinstance(value, list) else value

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(function)
    }


def _load_warehouse(spark: SparkSession, settings_file: str | None) -> Warehouse:
    """Load warehouse settings from a file, keeping passwords out of process lists and job history."""
    if settings_file is None:
        raise ValueError("a warehouse table needs the option --warehouse")
    return Warehouse(spark, **json.loads(Path(settings_file).read_text()))


def _get_job_parameters(function: Callable) -> list[Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _flatten_parameter(parameter: Parameter) -> list[Parameter]:
    """Expand a dataclass parameter into its fields; leave other parameters as they are.

    Field defaults come from the parameter's default instance, if it has one.
    """
    if not is_dataclass(parameter.annotation):
        return [parameter]
    fields = list(inspect.signature(parameter.annotation).parameters.values())
    if parameter.default is Parameter.empty:
        return fields
    return [
        field.replace(default=getattr(parameter.default, field.name))
        for field in fields
    ]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        return _get_argparse_kwargs(get_args(annotation)[0])
    if annotation is bool:
        return {"action": BooleanOptionalAction}
    if get_origin(annotation) in (tuple, Sequence):
        return {
            **_get_argparse_kwargs(get_args(annotation)[0]),
            "nargs": 2 if annotation == Period else "+",
        }
    if annotation in (date, datetime):
        return {
            "type": annotation.fromisoformat,
            "metavar": annotation.__name__.upper(),
        }
    return {"type": annotation}
