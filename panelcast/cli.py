"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.jobs import (
    answers,
    club_loading,
    features,
    full_refresh,
    load_cycle,
    loading,
    promotion,
    streams,
    training,
)
from panelcast.queries.catalog import discover_queries
from panelcast.session import build_session
from panelcast.sources.tables import replace_table


def query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the predefined query NAME on the tables in DATA_DIR, optionally writing to TARGET."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"no query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return replace_table(result, target) if target else result


COMMANDS = (
    loading.ingest_game_logs,
    club_loading.ingest_by_club,
    loading.import_game_logs,
    loading.append_new_games,
    loading.merge_game_loads,
    loading.compact_game_logs,
    loading.ingest_season_totals,
    loading.ingest_season_files,
    loading.quarantine_documents,
    features.build_features,
    features.refresh_features,
    features.bucket_by_player,
    features.build_player_features,
    load_cycle.run_load_cycle,
    training.train_and_compare,
    promotion.retrain_and_promote,
    promotion.serve_version,
    answers.predict_requests,
    answers.explain_predictions,
    answers.quarantine_requests,
    answers.backfill_predictions,
    answers.predict_shot_chances,
    answers.predict_matchups,
    answers.search_players,
    answers.player_history,
    answers.publish_teams,
    full_refresh.feeds_to_predictions,
    streams.stream_game_logs,
    streams.stream_first_arrivals,
    streams.stream_current_form,
    streams.stream_opponent_average,
    streams.stream_rolling_features,
    streams.stream_load_monitor,
    streams.stream_predictions,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print a preview of its result."""
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        doc = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    job = args["job"]
    result = job(build_session(f"panelcast {job.__name__}"), **_build_kwargs(job, args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    else:
        print(result)


def _get_parameters(target: Callable) -> list[tuple[str, type, object]]:
    """Return (name, type, default) for each parameter of a job or config class except ``spark``."""
    hints = get_type_hints(target)
    parameters = inspect.signature(target).parameters.values()
    return [(p.name, hints[p.name], p.default) for p in parameters if p.name != "spark"]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add required job parameters as positionals, and the rest and config fields as options."""
    for name, hint, default in _get_parameters(target):
        option = f"--{name.replace('_', '-')}"
        required = default is inspect.Parameter.empty
        if is_dataclass(hint):
            _add_arguments(parser, hint)
        elif required and not is_dataclass(target):
            parser.add_argument(
                name, metavar=name.upper(), **_get_argparse_options(hint)
            )
        elif required:
            parser.add_argument(option, required=True, **_get_argparse_options(hint))
        else:
            help_text = f"default: {json.dumps(default)}".replace("%", "%%")
            parser.add_argument(
                option, default=default, help=help_text, **_get_argparse_options(hint)
            )


def _get_argparse_options(hint: type) -> dict:
    """Map a type hint to argparse options for a boolean flag, JSON object, list or scalar."""
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(hint) is Mapping:
        return {"type": json.loads}
    arg_type = get_args(hint)[0] if get_args(hint) else hint
    return (
        {"type": arg_type, "nargs": "+"}
        if get_origin(hint) is Sequence
        else {"type": arg_type}
    )


def _build_kwargs(target: Callable, args: Mapping[str, object]) -> dict:
    return {
        name: hint(**_build_kwargs(hint, args)) if is_dataclass(hint) else args[name]
        for name, hint, _ in _get_parameters(target)
    }
