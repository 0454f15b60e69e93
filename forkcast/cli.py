"""CLI that exposes each job and query as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import Field, fields
from itertools import product
from typing import get_args

from pyspark.sql import DataFrame

from forkcast.jobs.collaborative import run_als_job
from forkcast.jobs.content import run_content_job
from forkcast.jobs.ingest import load_businesses, load_reviews
from forkcast.jobs.refresh import (
    fit_models,
    load_exports,
    merge_tables,
    run_refresh_job,
)
from forkcast.jobs.serving import read_stored, recommend_from_model, score_from_models
from forkcast.plans import (
    collaborative,
    content,
    evaluation,
    features,
    graph,
    maintenance,
    preparation,
    quality,
    similarity,
    supervised,
)
from forkcast.session import build_session
from forkcast.settings import AlsSettings, Market
from forkcast.streaming import reviews, serving, users

Command = Callable[..., DataFrame]

_JOB_COMMANDS = (
    run_content_job,
    run_als_job,
    run_refresh_job,
    load_businesses,
    load_reviews,
    load_exports,
    merge_tables,
    fit_models,
    score_from_models,
    recommend_from_model,
    read_stored,
)
_QUERY_MODULES = (
    preparation,
    quality,
    features,
    content,
    collaborative,
    evaluation,
    similarity,
    graph,
    supervised,
    maintenance,
    reviews,
    users,
    serving,
)
_PATH_HELP = {
    "data_dir": "folder of the raw Parquet tables, or of loaded or merged ones",
    "loaded_dir": "folder of the loaded exports",
    "path": "JSON-lines file, folder or glob",
    "business_path": "JSON-lines export of the businesses",
    "review_path": "JSON-lines export of the reviews",
    "model_dir": "folder of the saved model",
    "output_dir": "folder of the stored tables; give the same one again to resume",
    "requests_path": "Parquet file or folder of the requests",
    "answers_path": "new Parquet folder for the answers",
    "table": "name of the stored table",
}
_FIELD_HELP = {
    "city": "exact spelling of the city",
    "anchor": "text that a business's categories must contain",
    "min_review_count": "lowest review count on a listing",
    "min_user_ratings": "lowest number of ratings of an active user",
    "held_out_percent": "share of the ratings that is kept from training",
    "split_seed": "seed of the split",
    "factors": "length of the vectors",
    "reg": "penalty on a vector's squared norm, per rating",
    "iterations": "times that both sides are solved",
    "seed": "seed of the starting vectors",
    "blocks": "tasks per side of a fit",
}


def get_table_queries() -> list[Command]:
    """Return all public query functions that read from the raw table directory."""
    return [
        function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "forkcast", description="Restaurant recommenders on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*_JOB_COMMANDS, *get_table_queries()):
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-result", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print or save its result."""
    args = vars(build_parser().parse_args(argv))
    command, output_path, num_rows = (
        args.pop(name) for name in ("command", "save_result", "show")
    )
    for name in inspect.signature(command).parameters:
        if name == "market":
            args[name] = Market(**_pop_field_values(args, Market))
        elif name == "settings":
            args[name] = AlsSettings(**_pop_field_values(args, AlsSettings))
        elif name == "grid":
            grid = _pop_field_values(args, AlsSettings)
            args[name] = [
                AlsSettings(**dict(zip(grid, vals))) for vals in product(*grid.values())
            ]
    result = command(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name in _PATH_HELP:
        # Require paths: outputs default to the checkpoint directory, where they are easy to miss.
        parser.add_argument(
            _to_flag(parameter.name), required=True, help=_PATH_HELP[parameter.name]
        )
    elif parameter.name == "supersede":
        parser.add_argument(
            "--supersede", action="store_true", help="replace a saved model"
        )
    elif parameter.name == "training_percents":
        flag = _to_flag(parameter.name)
        help_text = "shares of ratings to train on (default: %(default)s)"
        parser.add_argument(
            flag, type=int, nargs="+", default=parameter.default, help=help_text
        )
    elif parameter.name == "grid":
        for field in _get_cli_fields(AlsSettings):
            values = dict.fromkeys(
                getattr(settings, field.name) for settings in parameter.default
            )
            _add_field_option(parser, field, list(values), nargs="+")
    elif parameter.name in ("market", "settings"):
        for field in _get_cli_fields(type(parameter.default)):
            _add_field_option(parser, field, getattr(parameter.default, field.name))


def _add_field_option(
    parser: argparse.ArgumentParser,
    field: Field,
    default: object,
    nargs: str | None = None,
) -> None:
    if field.name == "city" and default is None:
        parser.set_defaults(city=None)
        return
    arg_type, *_ = get_args(field.type) or [field.type]
    help_text = f"{_FIELD_HELP[field.name]} (default: %(default)s)"
    parser.add_argument(
        _to_flag(field.name),
        type=arg_type,
        nargs=nargs,
        default=default,
        help=help_text,
    )


def _get_cli_fields(kind: type) -> list[Field]:
    return [field for field in fields(kind) if field.name in _FIELD_HELP]


def _pop_field_values(args: dict, kind: type) -> dict:
    return {field.name: args.pop(field.name) for field in _get_cli_fields(kind)}


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
