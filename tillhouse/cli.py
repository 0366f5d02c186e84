"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillhouse.functions.dates import Period
from tillhouse.functions.labels import Bands
from tillhouse.plans.adhoc import run_sql
from tillhouse.plans.constraints import CustomRule
from tillhouse.registry import JOBS, Job
from tillhouse.session import session_builder

COMMANDS = {**JOBS, "sql": run_sql}
# Parsers for parameter types that cannot be constructed directly from a string.
ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    Period: Period.parse,
    Bands: Bands.parse,
    CustomRule: CustomRule.parse,
    Mapping[str, str]: lambda text: dict(
        pair.split("=", 1) for pair in text.split(",")
    ),
}
FOLDER_HELP = {
    "target": "folder of the database to change; without it, a trial run in scratch space",
    "warehouse": "folder of the warehouse, if it is not the source",
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = COMMANDS
) -> None:
    options = vars(build_parser(commands).parse_args(argv))
    job_name = options.pop("job")
    output_options = {
        key: options.pop(key) for key in ("where", "order_by", "output", "show")
    }
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    spark = session_builder(f"tillhouse {job_name}").getOrCreate()
    _output_result(commands[job_name](spark, **options), **output_options)


def build_parser(commands: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in commands.items():
        help_text = job.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=help_text, description=job.__doc__
        )
        subparser.add_argument("source", help="folder of the database to read")
        subparser.add_argument(
            "--where", help="keep the result rows that meet this SQL condition"
        )
        subparser.add_argument(
            "--order-by", nargs="+", metavar="COLUMN[:desc]", help="sort the rows"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        _spark, _source, *parameters = inspect.signature(
            job, eval_str=True
        ).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    default = parameter.default
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    if isinstance(default, Mapping):
        display_default = ",".join(f"{key}={value}" for key, value in default.items())
    help_text = FOLDER_HELP.get(parameter.name, f"default: {display_default}")
    kwargs = {"default": default, "help": help_text.replace("%", "%%")}
    if get_origin(param_type) is tuple:
        kwargs["nargs"] = "*"
    if get_origin(param_type) in (tuple, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = ARGUMENT_PARSERS.get(param_type, param_type)
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _output_result(
    df: DataFrame,
    where: str | None,
    order_by: list[str] | None,
    output: str | None,
    show: int,
) -> None:
    if where:
        df = df.filter(where)
    if order_by:
        columns = [sort_key.removesuffix(":desc") for sort_key in order_by]
        df = df.orderBy(
            columns, ascending=[sort_key in columns for sort_key in order_by]
        )
    if output:
        df.write.parquet(output)
    else:
        df.show(show, truncate=False)
