"""First-week features of credit-card accounts: feature jobs, checks, models and streams."""

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from weekone.cli.options import add_options, build_kwargs
from weekone.jobs import (
    catch_up,
    features,
    files,
    history,
    inquiry,
    ledger_tables,
    refresh,
    upkeep,
    upsert,
)
from weekone.models import risk, segments
from weekone.queries import get_named_queries
from weekone.session import build_session
from weekone.streaming import daily, historical, ledger

log = logging.getLogger(__name__)

JOBS = {
    "historical": features.run_historical,
    "daily": features.run_daily,
    "replay": features.run_replay,
    "replay-exports": features.run_replay_from_exports,
    "cycle": features.run_cycle,
    "audit": features.audit_table,
    "catch-up": catch_up.catch_up,
    "backfill-current": upsert.backfill,
    "merge-daily": upsert.merge_daily,
    "build-stored": refresh.build,
    "refresh": refresh.refresh,
    "reclassify": refresh.reclassify,
    "correct-accounts": refresh.correct_accounts,
    "store-history": history.store_history,
    "as-of": history.features_as_of,
    "load-lookup": files.load_lookup,
    "load-qa": files.load_qa,
    "convert-dates": files.convert_dates,
    "qa-features": files.run_historical_from_qa,
    "qa-sample": files.export_sample,
    "validate": ledger_tables.validate,
    "enrich": ledger_tables.store_enriched,
    "account-days": ledger_tables.store_account_days,
    "extract": ledger_tables.extract_lookback,
    "store-ledger": inquiry.store_ledger,
    "store-accounts": inquiry.store_accounts,
    "inquire": inquiry.inquire,
    "fit-scorecard": risk.fit_scorecard,
    "explain": risk.explain_scores,
    "holdout": risk.score_later_accounts,
    "backtest": risk.backtest,
    "train-daily": risk.train_daily_model,
    "score-daily": risk.score_daily,
    "fit-segments": segments.fit_segments,
    "assign-segments": segments.assign_daily,
    "stream-daily": daily.emit_closed_weeks,
    "stream-features": historical.keep_features_current,
    "stream-alerts": historical.raise_early_alerts,
    "stream-ingest": ledger.ingest,
    "stream-totals": ledger.keep_group_totals,
    "deliver": upkeep.deliver,
    "compact-ledger": upkeep.compact_ledger,
    "compact-table": upkeep.compact_table,
    "compact-state": upkeep.compact_state,
    "superseded": upkeep.list_superseded,
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weekone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_named_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits with a non-zero status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weekone").setLevel(logging.INFO)
    spark = build_session()
    result = options.function(spark, **build_kwargs(options.function, options, spark))
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    log.info("%s succeeded", options.command)


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(function=function)
    add_options(parser, function)
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
