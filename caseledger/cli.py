"""Command-line interface, generated from the functions in :mod:`caseledger.commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseledger import commands, plans
from caseledger.commands.changes import TABLE_VIEWS
from caseledger.commands.topics import MESSAGE_VIEWS, TOPIC_VIEWS
from caseledger.discovery import get_docstring_summary
from caseledger.operators.documents import IdStrategy, Route
from caseledger.session import build_session
from caseledger.sources.database import (
    CONNECTIONS,
    Database,
    JdbcDatabase,
    ParquetWarehouse,
)
from caseledger.sources.topics import NUM_PARTITIONS, Broker, FolderBroker, KafkaBroker
from caseledger.streaming.control import await_termination


def pair(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE``."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ValueError("expected NAME=VALUE")
    return name.strip(), value.strip()


def route(text: str) -> Route:
    """Parse ``COLLECTION[:generated|key|whole-key|value]``."""
    collection, _, id_strategy = text.partition(":")
    return Route(collection, IdStrategy(id_strategy or IdStrategy.GENERATED))


def topic_route(text: str) -> tuple[str, Route]:
    """Parse ``TOPIC=ROUTE``."""
    topic, route_spec = pair(text)
    return topic, route(route_spec)


# argparse settings for each command parameter. Defaults come from the command's signature.
_OPTIONS = {
    "accounted_report": {"help": "the output folder of the topic view of that name"},
    "allow": {"help": "the only fields to keep, as dotted paths", "nargs": "+"},
    "block": {"help": "the fields to drop, as dotted paths", "nargs": "+"},
    "broker": {"help": "kafka://HOST:PORT[,...], or a folder of topics"},
    "changes": {"help": "a folder to which Parquet files of changes are added"},
    "check": {"help": "what to check", "choices": ["headers", "lines"]},
    "checkpoint": {"help": "the folder in which the job records its progress"},
    "collation": {
        "help": "how to compare text; UNICODE_CI_AI ignores case and accents"
    },
    "cutoff": {"help": "the first day that counts", "type": date.fromisoformat},
    "data": {"help": "a dataset folder"},
    "database": {"help": "a JDBC URL, or a folder of Parquet tables"},
    "default": {
        "help": "the route: COLLECTION[:generated|key|whole-key|value]",
        "type": route,
    },
    "delete_on_null": {
        "help": "let a null value delete its document",
        "action": "store_true",
    },
    "documents": {"help": "the collection's documents, in Parquet"},
    "exactly_once": {"help": "let no failure double a row", "action": "store_true"},
    "folder": {"help": "the folder in which CSV files land"},
    "interval": {"help": "keep running, with a micro-batch every '30 seconds', say"},
    "key_allow": {"help": "the only fields of the key to keep", "nargs": "+"},
    "key_block": {"help": "the fields of the key to drop", "nargs": "+"},
    "keys": {"help": "the columns of the table's key", "nargs": "+"},
    "matches": {
        "help": "PATH=TEXT that a change must have",
        "type": pair,
        "nargs": "+",
    },
    "max_files": {"help": "files per micro-batch, 0 for all", "type": int},
    "messages": {
        "help": "a folder to which Parquet files of document messages are added"
    },
    "name": {
        "help": "one of the queries below",
        "choices": plans.catalog(),
        "metavar": "NAME",
    },
    "namespace": {"help": "DATABASE.COLLECTION"},
    "observations": {"help": "loaded observations, in Parquet"},
    "ops": {"help": "the only kinds of change to keep", "nargs": "+"},
    "output": {"help": "the folder to write"},
    "overrides": {
        "help": "TOPIC=ROUTE for exceptions",
        "type": topic_route,
        "nargs": "+",
    },
    "prefix": {"help": "the start of the topics' names"},
    "rename_patterns": {
        "help": "PATTERN=REPLACEMENT for field names",
        "type": pair,
        "nargs": "+",
    },
    "renames": {"help": "PATH=NAME of fields to rename", "type": pair, "nargs": "+"},
    "report_topic": {"help": "the topic that the report is exported to"},
    "snapshot": {"help": "the table's rows, in Parquet"},
    "snapshots": {
        "help": "TABLE=PATH of a table's first rows",
        "type": pair,
        "nargs": "+",
    },
    "split_by": {
        "help": "the date or number column by which to read the table in parallel"
    },
    "start": {"help": "the UTC time to rewind to", "type": datetime.fromisoformat},
    "suffix": {"help": "the end of the topics' names"},
    "table": {"help": "the table's name"},
    "table_view": {"help": "what to maintain", "choices": TABLE_VIEWS},
    "tables": {"help": "the tables to capture", "nargs": "+"},
    "target": {"help": "the topic to write"},
    "timeout": {"help": "fail if not finished after so many seconds", "type": float},
    "topic": {"help": "the topic's name"},
    "topic_view": {"help": "what to maintain", "choices": TOPIC_VIEWS | MESSAGE_VIEWS},
    "topics": {"help": "the topics to take", "nargs": "+"},
    "wait": {"help": "follow the topic for so many seconds", "type": float},
    "within": {"help": "forget changes, and drop late ones, after '7 days', say"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, awaiting any stream until it drains (indefinitely if an interval is set)."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("caseledger").setLevel(logging.INFO)
    spark = spark or build_session(f"caseledger {args.command}")
    kwargs = {
        name: getattr(args, name) for name in _get_command_parameters(args.function)
    }
    if kwargs.get("broker") is not None:
        kwargs["broker"] = open_broker(
            spark,
            args.broker,
            dict(args.kafka_options),
            args.partitions,
            args.max_bytes,
        )
    if "database" in kwargs:
        kwargs["database"] = open_database(
            spark, args.database, args.jdbc_properties, args.connections
        )
    query = args.function(spark, **kwargs)
    if query is not None:
        await_termination(query, args.timeout)


def open_broker(
    spark: SparkSession,
    address: str,
    options: dict[str, str],
    partitions: int = NUM_PARTITIONS,
    max_bytes: int | None = None,
) -> Broker:
    """Return a Kafka broker for ``kafka://HOST:PORT``, or a folder-backed broker for a path."""
    if address.startswith("kafka://"):
        return KafkaBroker(spark, address.removeprefix("kafka://"), options)
    return FolderBroker(spark, address, partitions, max_bytes)


def open_database(
    spark: SparkSession,
    address: str,
    properties: Path | None,
    connections: int = CONNECTIONS,
) -> Database:
    """Open a JDBC database or Parquet warehouse. Credentials come from the properties file."""
    if not address.startswith("jdbc:"):
        return ParquetWarehouse(spark, address)
    lines = properties.read_text().splitlines() if properties else []
    settings = [
        pair(line) for line in lines if line.strip() and not line.startswith("#")
    ]
    return JdbcDatabase(spark, address, dict(settings), connections)


def _get_command_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    """Return a command's parameters, excluding the leading Spark session."""
    return dict(list(inspect.signature(function).parameters.items())[1:])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseledger")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.catalog().items():
        summary = get_docstring_summary(function)
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=summary, description=summary
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        if name == "query":
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = _format_query_help()
    return parser


def _format_query_help() -> str:
    return "\n".join(
        f"  {name}\n      {get_docstring_summary(query)}"
        for name, query in plans.catalog().items()
    )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = _get_command_parameters(function)
    for name, parameter in parameters.items():
        settings = dict(_OPTIONS[name])
        if parameter.default is parameter.empty:
            settings["required"] = True
        else:
            settings["default"] = parameter.default
            settings["help"] += " (default: %(default)s)" if parameter.default else ""
        parser.add_argument(f"--{_to_kebab_case(name)}", **settings)
    if "broker" in parameters:
        help_text = "NAME=VALUE options for Spark's Kafka connector"
        parser.add_argument(
            "--kafka-options", type=pair, nargs="+", default=(), help=help_text
        )
        help_text = "the partitions of each topic in a folder (default: %(default)s)"
        parser.add_argument(
            "--partitions", type=int, default=NUM_PARTITIONS, help=help_text
        )
        help_text = "the most bytes that a micro-batch takes from a topic in a folder"
        parser.add_argument("--max-bytes", type=int, help=help_text)
    if "database" in parameters:
        help_text = "a file of NAME=VALUE lines: credentials and options for Spark's JDBC source"
        parser.add_argument("--jdbc-properties", type=Path, help=help_text)
        help_text = "how many tasks may use the database at once (default: %(default)s)"
        parser.add_argument(
            "--connections", type=int, default=CONNECTIONS, help=help_text
        )
    if inspect.signature(function).return_annotation is StreamingQuery:
        parser.add_argument("--timeout", **_OPTIONS["timeout"])


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
