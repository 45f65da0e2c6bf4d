"""Build, maintain and query a warehouse of song plays."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.catalog import discover_queries, discover_tables
from playmart.jobs import etl
from playmart.jobs.daily_summary import apply_log
from playmart.jobs.dimensions import merge_songs, merge_users
from playmart.jobs.exports import export_wide
from playmart.jobs.incremental import add_dimensions, apply_delivery
from playmart.jobs.level_history import merge_levels
from playmart.jobs.loading import LoadRefused
from playmart.jobs.maintenance import compact_star
from playmart.jobs.purge import purge_users
from playmart.jobs.repairs import add_songs, rebuild_month
from playmart.jobs.reset import reset
from playmart.jobs.retraction import retract
from playmart.model import ALL_TABLES, FACT_SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.plans.inventory import stored_columns, stored_row_counts
from playmart.plans.questions import answer_all
from playmart.plans.star import Star
from playmart.quality.comparison import differences
from playmart.quality.star import orphan_keys, quarantine_causes, repeated_keys
from playmart.reports import REPORTS, run_report
from playmart.session import start_session
from playmart.sources import files, inputs
from playmart.sources.scratch import materialized
from playmart.sources.warehouse import Warehouse, new_load_label
from playmart.streaming import runner
from playmart.streaming.counters import hourly_plays_job, leaderboard_job
from playmart.streaming.errors import error_context_job
from playmart.streaming.ingest import log_to_star_job, star_job
from playmart.streaming.sessions import listening_sessions_job
from playmart.streaming.users import user_state_job

_log = logging.getLogger("playmart")

_MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "warehouse": {"required": True, "help": "location of the warehouse"},
    "log": {
        "required": True,
        "help": "folder of log files, or a .parquet table of their lines",
    },
    "log-paths": {
        "required": True,
        "help": "JSON path file, or a .parquet table of paths",
    },
    "songs": {
        "required": True,
        "help": "folder of song files, or a .parquet table of them",
    },
    "append": {
        "action": "store_true",
        "help": "add to every table instead of replacing it",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "year": {"required": True, "type": int},
    "month": {"required": True, "type": int, "choices": range(1, 13)},
    "delivery": {"required": True, "help": "label of a staged load, like delivery-3"},
    "other": {"required": True, "help": "location of the newer warehouse"},
    "users": {"required": True, "help": "Parquet table with a user_id column"},
    "target": {"required": True, "help": "location under which songplays_wide is kept"},
    "data": {"required": True, "help": "folder that holds the input tables"},
    "output": {
        "help": "new folder for the whole result as Parquet; otherwise some rows are shown"
    },
    "events": {"required": True, "help": "Parquet table of staged log records"},
    "records": {"required": True, "help": "Parquet table of staged song records"},
    "inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "every": {"help": "keep running and look for input this often, like '1 minute'"},
}

_EVENT_STREAMS: dict[str, Callable[[Warehouse], runner.StreamJob]] = {
    "star": lambda warehouse: star_job(),
    "top-songs": lambda warehouse: leaderboard_job(warehouse.read(STAGING_SONGS)),
    "hourly-plays": lambda warehouse: hourly_plays_job(),
    "user-state": lambda warehouse: user_state_job(),
    "listening-sessions": lambda warehouse: listening_sessions_job(),
    "error-context": lambda warehouse: error_context_job(),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 only if all of it succeeded."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (LoadRefused, FileNotFoundError, FileExistsError, ValueError) as refusal:
        _log.error("%s", refusal)
        return 1
    except Exception:
        _log.exception("the command failed")
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Namespace], None], *names: str) -> ArgumentParser:
        title = command.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            title, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for name in names:
            own.add_argument(f"--{name}", **_OPTIONS[name])
        return own

    sources = ("log", "log-paths", "songs")
    add(_reset, "warehouse")
    add(_load, "warehouse", *sources, "append", "strict")
    add(_resume, "warehouse", *sources)
    add(_answer, "warehouse")
    add(_check, "warehouse")
    add(_refresh, "warehouse", *sources)
    add(_add_log, "warehouse", "log", "log-paths")
    add(_add_songs, "warehouse", "songs")
    add(_merge_users, "warehouse", "events")
    add(_merge_songs, "warehouse", "records")
    add(_summarize, "warehouse", "events")
    add(_backfill, "warehouse", "year", "month")
    add(_retract, "warehouse", "delivery")
    add(_compact, "warehouse")
    add(_compare, "warehouse", "other", "output")
    add(_purge, "warehouse", "users")
    add(_export, "warehouse", "target")
    add(_stream_log, "warehouse", "inbox", "log-paths", "every")
    add(_stream, "warehouse", "inbox", "every").add_argument(
        "job", choices=_EVENT_STREAMS
    )
    add(_report, "warehouse", "output").add_argument(
        "name", choices=REPORTS, metavar="name"
    )
    add(_sql, "warehouse", "output").add_argument(
        "statement", help="a query in Spark SQL"
    )
    add(_list)
    add(_query, "data", "output").add_argument("name", help="a query that `list` shows")
    return parser


def _reset(options: Namespace) -> None:
    """Drop the seven tables and create them again, empty."""
    reset(_open_warehouse(options))


def _load(options: Namespace) -> None:
    """Load raw log and song files into staging, then fill the star."""
    etl.load(
        _open_warehouse(options),
        _read_delivery(options),
        append=options.append,
        strict=options.strict,
    )


def _resume(options: Namespace) -> None:
    """Finish a load that stopped halfway."""
    etl.resume(_open_warehouse(options), _read_delivery(options))


def _answer(options: Namespace) -> None:
    """Answer the four business questions from the stored star."""
    _show(answer_all(Star.stored(_open_existing_warehouse(options))))


def _check(options: Namespace) -> None:
    """Show stored columns, row counts, quarantined rows, and repeated and orphaned keys."""
    warehouse = _open_existing_warehouse(options)
    star = Star.stored(warehouse)
    _show(stored_columns(warehouse))
    _show(stored_row_counts(warehouse))
    _show(quarantine_causes(warehouse))
    _show(
        repeated_keys(star)
        .groupBy("table_name")
        .count()
        .toDF("table_name", "repeated_keys")
    )
    _show(
        orphan_keys(star).groupBy("dimension").count().toDF("dimension", "orphan_keys")
    )


def _refresh(options: Namespace) -> None:
    """Reset, load, and report the table sizes and the four answers."""
    _show(
        etl.refresh(_open_warehouse(options), _read_delivery(options)).orderBy(
            "section", "place"
        )
    )


def _add_log(options: Namespace) -> None:
    """Add the log files that were not loaded before, without doubling resent plays."""
    warehouse = _open_existing_warehouse(options)
    spark = warehouse.spark
    songs = warehouse.read(STAGING_SONGS)
    log = (
        inputs.read_lines_table(spark, options.log)
        if _is_parquet_path(options.log)
        else options.log
    )
    for loaded in apply_delivery(
        warehouse, log, _read_log_paths(spark, options), songs
    ):
        etl.log_progress(loaded)


def _add_songs(options: Namespace) -> None:
    """Add song files to the catalog, and recover the plays that were waiting for them."""
    warehouse = _open_existing_warehouse(options)
    _log.info(
        "%d plays recovered",
        add_songs(warehouse, _read_song_files(warehouse.spark, options)),
    )


def _merge_users(options: Namespace) -> None:
    """Merge log records into the current users and into their level history."""
    warehouse = _open_existing_warehouse(options)
    events = warehouse.spark.read.parquet(options.events)
    merge_levels(warehouse, events)
    _show(merge_users(warehouse, events).groupBy("change").count())


def _merge_songs(options: Namespace) -> None:
    """Merge song records into the dimension that has one row per song."""
    warehouse = _open_existing_warehouse(options)
    records = warehouse.spark.read.parquet(options.records)
    _show(merge_songs(warehouse, records).groupBy("change").count())


def _summarize(options: Namespace) -> None:
    """Add some log records to the star, and update the daily summary of their dates."""
    warehouse = _open_existing_warehouse(options)
    events = warehouse.spark.read.parquet(options.events)
    apply_log(warehouse, events, warehouse.read(STAGING_SONGS))
    add_dimensions(warehouse, events, new_load_label("log"))


def _backfill(options: Namespace) -> None:
    """Rebuild one month of the fact table from staging."""
    warehouse = _open_existing_warehouse(options)
    events = warehouse.read(STAGING_EVENTS)
    songs = warehouse.read(STAGING_SONGS)
    etl.log_progress(
        rebuild_month(warehouse, events, songs, options.year, options.month)
    )


def _retract(options: Namespace) -> None:
    """Undo one log delivery, keeping every row that other deliveries also gave."""
    for table, deleted in retract(
        _open_existing_warehouse(options), options.delivery
    ).items():
        _log.info("%s: %d rows deleted", table, deleted)


def _compact(options: Namespace) -> None:
    """Merge the many small loads of the star tables, keeping every row and id."""
    for table, rewritten in compact_star(_open_existing_warehouse(options)).items():
        _log.info("%s: %d rows rewritten", table, rewritten)


def _compare(options: Namespace) -> None:
    """Show the rows in which two warehouses differ. The status is 0 only if they agree."""
    found = differences(
        _open_warehouse(options), Warehouse(start_session(), options.other)
    )
    with materialized(found) as found:
        _write_or_show(found, options)
        if count := found.count():
            raise ValueError(f"the warehouses differ in {count} rows")


def _purge(options: Namespace) -> None:
    """Erase users from every table and quarantine of the warehouse."""
    warehouse = _open_existing_warehouse(options)
    for purged in purge_users(warehouse, warehouse.spark.read.parquet(options.users)):
        _log.info(
            "%s: %d rows deleted", purged.table, purged.rows_before - purged.rows_after
        )


def _export(options: Namespace) -> None:
    """Export the plays as one flat table in year and month folders."""
    warehouse = _open_existing_warehouse(options)
    facts = warehouse.read(FACT_SONGPLAYS)
    songs = warehouse.read(STAGING_SONGS)
    exported = export_wide(Warehouse(warehouse.spark, options.target), facts, songs)
    _log.info("%d plays exported", exported)


def _stream_log(options: Namespace) -> None:
    """Stream arriving log lines into staging and the star, from where the last run stopped."""
    warehouse = _open_existing_warehouse(options)
    lines = runner.read_parquet_stream(
        warehouse.spark, options.inbox, inputs.LINES_SCHEMA
    )
    job = log_to_star_job(_read_log_paths(warehouse.spark, options))
    runner.start(job, lines, warehouse, options.every).awaitTermination()


def _stream(options: Namespace) -> None:
    """Stream arriving log records into a live table, from where the last run stopped."""
    warehouse = _open_existing_warehouse(options)
    events = runner.read_parquet_stream(
        warehouse.spark, options.inbox, STAGING_EVENTS.schema
    )
    job = _EVENT_STREAMS[options.job](warehouse)
    runner.start(job, events, warehouse, options.every).awaitTermination()


def _report(options: Namespace) -> None:
    """Run one of the reports that `list` marks with a star on the stored tables."""
    _write_or_show(run_report(_open_existing_warehouse(options), options.name), options)


def _sql(options: Namespace) -> None:
    """Run a query of your own over the stored tables and their quarantines."""
    warehouse = _open_existing_warehouse(options)
    for table in filter(warehouse.exists, discover_tables()):
        warehouse.register(table)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _list(options: Namespace) -> None:
    """List the ready-made queries. A star marks those that also run as reports."""
    for name, query in discover_queries().items():
        print(
            f"{'*' if name in REPORTS else ' '} {name:30}{query.__doc__.splitlines()[0]}"
        )


def _query(options: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    if options.name not in discover_queries():
        raise ValueError(f"there is no query named {options.name!r}")
    _write_or_show(
        discover_queries()[options.name](start_session(), options.data), options
    )


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(start_session(), options.warehouse)


def _open_existing_warehouse(options: Namespace) -> Warehouse:
    """A mistyped location must not pass for an empty warehouse."""
    warehouse = _open_warehouse(options)
    if absent := [table.name for table in ALL_TABLES if not warehouse.exists(table)]:
        raise FileNotFoundError(f"{options.warehouse} has no {', '.join(absent)}")
    return warehouse


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _read_log_paths(spark: SparkSession, options: Namespace) -> list[str]:
    read = (
        inputs.read_paths_table
        if _is_parquet_path(options.log_paths)
        else files.read_path_file
    )
    return read(spark, options.log_paths)


def _read_song_files(spark: SparkSession, options: Namespace) -> DataFrame:
    read = (
        inputs.read_files_table
        if _is_parquet_path(options.songs)
        else files.read_whole_files
    )
    return read(spark, options.songs)


def _read_delivery(options: Namespace) -> inputs.Delivery:
    spark = start_session()
    paths = _read_log_paths(spark, options)
    songs = _read_song_files(spark, options)
    if _is_parquet_path(options.log):
        return inputs.Delivery(
            inputs.read_lines_table(spark, options.log), paths, songs
        )
    # Listing first makes sure that no file is remembered without having been read.
    listed = files.list_files(spark, options.log)
    return inputs.Delivery(
        files.read_numbered_lines(spark, options.log), paths, songs, listed
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=False)
