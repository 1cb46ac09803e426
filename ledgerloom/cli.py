"""Run a job, a stream or a ready-made query from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from ledgerloom import commands
from ledgerloom.operators.refusals import Refused
from ledgerloom.session import build_session
from ledgerloom.sources.tables import InputFolder
from ledgerloom.sources.warehouse import Warehouse

_OPTIONS = {
    "source": {"required": True, "help": "folder of files to load"},
    "inbox": {
        "required": True,
        "help": "folder with a subfolder of arriving Parquet per log",
    },
    "tables": {
        "required": True,
        "help": "folder of input tables, each as <name>.parquet",
    },
    "warehouse": {"required": True, "help": "folder in which tables are published"},
    "manifest": {"required": True, "help": "Parquet table of doc_id and doc_name"},
    "name": {"required": True, "help": "name of the query or model"},
    "statement": {"required": True, "help": "a Spark SQL query"},
    "output": {
        "help": "new folder for the result as Parquet; without it, a preview is printed"
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "time to stamp on rows; default: now",
    },
    "every": {
        "help": "keep running at this interval, like '1 minute'; default: catch up and stop"
    },
    "schema_prefix": {
        "default": "",
        "help": "put before the schemas raw, staging and production",
    },
    "on_error": {
        "choices": ["raise", "quarantine"],
        "default": "raise",
        "help": "stop at the first refused row (default), or set refused rows aside",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Returns 0, or 1 if a request was refused and nothing was published."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig()
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    for name, factory in (("tables", InputFolder), ("warehouse", Warehouse)):
        if name in options:
            spark = SparkSession.getActiveSession() or build_session()
            options[name] = factory(spark, options[name])
    try:
        command(**options)
    except Refused as error:
        print(f"{error}. Nothing was published.", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in vars(commands).items():
        if getattr(
            function, "__module__", None
        ) == commands.__name__ and not name.startswith("_"):
            doc = function.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=doc, description=doc
            )
            subparser.set_defaults(command=function)
            for option in inspect.signature(function).parameters:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
    return parser
