"""CLI: ``python -m lendmart <job> <data_dir> [options]``. A job's keyword-only parameters become its options."""

import argparse
import inspect
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendmart.book import open_book
from lendmart.jobs import JOBS, Job
from lendmart.session import build_session

_ISO_FORMATS = {date: "YYYY-MM-DD", datetime: "YYYY-MM-DDTHH:MM"}


def sql(spark: SparkSession, data_dir: str, *, query: str = "SHOW VIEWS") -> DataFrame:
    """Run an ad hoc SQL query against the marts, loan history, balances and rates."""
    open_book(spark, data_dir).create_views()
    return spark.sql(query)


_COMMANDS = JOBS | {"sql": sql}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = _COMMANDS
) -> None:
    options = vars(build_parser(commands).parse_args(argv))
    name, data_dir, output = (options.pop(key) for key in ("job", "data_dir", "output"))
    result_df = commands[name](build_session(f"lendmart {name}"), data_dir, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def build_parser(commands: Mapping[str, Job] = _COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendmart", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in commands.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder to read")
        subparser.add_argument(
            "--output",
            help="a new folder for the result, as Parquet; else its first rows are shown",
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = parameter.annotation
        default = parameter.default
        if typing.get_origin(arg_type) in (types.UnionType, typing.Union):
            arg_type = typing.get_args(arg_type)[0]
        if default is parameter.empty:
            kwargs = dict(required=True)
        else:
            kwargs = dict(
                default=default, help=None if default is None else f"default: {default}"
            )
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(arg_type) is Sequence:
            parser.add_argument(flag, nargs="*", **kwargs)
        elif arg_type in _ISO_FORMATS:
            parser.add_argument(
                flag,
                type=arg_type.fromisoformat,
                metavar=_ISO_FORMATS[arg_type],
                **kwargs,
            )
        else:
            parser.add_argument(flag, type=arg_type, **kwargs)
