"""Run a corpus operator on a table in a data folder and write the full result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from playmart.catalog import Query
from playmart.llm import queries
from playmart.session import start_session
from playmart.sources.filesystem import Location

COMMANDS = (
    queries.page_texts,
    queries.language_id,
    queries.license_scan,
    queries.exact_dedup,
    queries.near_dedup,
    queries.passage_dedup,
    queries.embedding_dedup,
    queries.source_mix,
    queries.sequence_packing,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand from `COMMANDS`."""
    parser = ArgumentParser(prog="python -m playmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        _configure_parser(
            subparsers.add_parser(query.__name__, help=query.__doc__), query
        )
    _run_and_write_query(parser.parse_args(argv))


def run_command(query: Query, argv: Sequence[str] | None = None) -> None:
    """Run the CLI for a script with a single `query`."""
    _run_and_write_query(_configure_parser(ArgumentParser(), query).parse_args(argv))


def _configure_parser(parser: ArgumentParser, query: Query) -> ArgumentParser:
    parser.description = query.__doc__
    parser.add_argument(
        "--data", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    parser.set_defaults(query=query)
    return parser


def _run_and_write_query(args: Namespace) -> None:
    spark = start_session()
    # Fail fast: most operators run eagerly, so the writer would only detect this after the work.
    if Location(spark, args.output).is_folder():
        raise SystemExit(f"{args.output} exists already, and is never overwritten")
    args.query(spark, args.data).write.parquet(args.output)
