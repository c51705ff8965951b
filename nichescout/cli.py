"""Command-line interface: `python -m nichescout <command> ...`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nichescout.ingest.ownership import refresh_financials
from nichescout.maintenance.compaction import compact_tables
from nichescout.maintenance.export import export_database, export_tables
from nichescout.maintenance.migration import Store, migrate_tables
from nichescout.maintenance.reconciliation import reconcile_tables
from nichescout.maintenance.repair import repair_exports
from nichescout.plans.dashboard import publish_reports
from nichescout.plans.refresh import STAGES, build_merge_stages, run_refresh
from nichescout.players.history import write_daily_activity
from nichescout.players.pricing import write_price_history
from nichescout.scoring.browsing import MATCH_MODES, RankingFilter
from nichescout.scoring.jobs import export_ranking
from nichescout.session import build_session
from nichescout.sources.csv_files import write_csv
from nichescout.sources.database import Database
from nichescout.sources.sql import run_sql_query
from nichescout.sources.tables import TableFolder
from nichescout.streaming import catalogue_streams, player_streams

QUERY_PACKAGES = (
    "ingest",
    "scoring",
    "reports",
    "players",
    "mining",
    "models",
    "maintenance",
    "plans",
    "streaming",
)

# Jobs that read from a source directory and write to a target directory.
JOBS = {
    **STAGES,
    "refresh_financials": refresh_financials,
    "compact": compact_tables,
    "price_history": write_price_history,
    "daily_activity": write_daily_activity,
    "dashboard": publish_reports,
    "export_csv": export_tables,
    "repair_csv": repair_exports,
}

STREAMS = {
    "games": catalogue_streams.stream_games,
    "tags": catalogue_streams.stream_tags,
    "reviews": catalogue_streams.stream_reviews,
    "snapshots": player_streams.stream_snapshots,
    "hourly_players": player_streams.stream_hourly_players,
    "live_players": player_streams.stream_live_players,
    "poll_outages": player_streams.stream_poll_outages,
    "tag_audience": player_streams.stream_tag_audience,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"nichescout.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nichescout").setLevel(logging.INFO)
    return options.run(spark or build_session(options.master), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "nichescout", description="Analyse a game catalogue."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *path_args: str, choices=None
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        if choices:
            command_parser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    refresh = add_command("refresh", _refresh, "source", "target")
    refresh.add_argument(
        "--merge", action="store_true", help="merge into the stored scores"
    )
    refresh.add_argument(
        "--at", type=datetime.fromisoformat, help="load time of merged scores"
    )
    add_command("run", _run_job, "source", "target", choices=JOBS)
    stream = add_command("stream", _stream, "source", "target", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query, "source", choices=discover_queries())
    sql = add_command("sql", _sql, "source")
    sql.add_argument("statement")
    sql.add_argument(
        "--values", type=json.loads, help="values of its :parameters, as JSON"
    )
    reconcile = add_command("reconcile", _reconcile, "source", "target")
    for result_parser in (query, sql, reconcile):
        result_parser.add_argument("--csv", help="folder to write the whole result to")
        result_parser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )

    ranking = add_command("ranking", _ranking, "source", "target")
    defaults = RankingFilter()
    ranking.add_argument("--indie-only", action="store_true")
    ranking.add_argument(
        "--max-complexity", type=float, default=defaults.max_complexity
    )
    ranking.add_argument(
        "--score-range", type=float, nargs=2, default=defaults.score_range
    )
    ranking.add_argument(
        "--tag", action="append", default=[], help="required tag; can be repeated"
    )
    ranking.add_argument("--match", choices=MATCH_MODES, default=defaults.match)
    ranking.add_argument("--rows", type=int)
    ranking.add_argument("--stored", action="store_true", help="read the stored scores")

    migrate = add_command("migrate", _migrate, "source", "target", "rejects")
    export = add_command("export-database", _export_database, "source", "target")
    for side, subparsers in (("source", (export,)), ("target", ())):
        for subparser in (migrate, reconcile, *subparsers):
            subparser.add_argument(
                f"--{side}-properties", type=Path, help="JSON file of JDBC options"
            )
    return parser


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run all loads and the scoring. The exit status is 1 if a stage failed."""
    stages = build_merge_stages(options.at) if options.merge else STAGES
    results = run_refresh(spark, options.source, options.target, stages)
    print(*results, sep="\n")
    return int(any(result.error for result in results))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single load, the scoring, a publication or an export."""
    result = JOBS[options.name](spark, options.source, options.target)
    if isinstance(result, DataFrame):
        result.show(result.count(), truncate=False)
    elif result is not None:
        print(json.dumps(result))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a table up to date with the files that have landed since the stream last ran."""
    STREAMS[options.name](
        spark, options.source, options.target, options.files_per_batch
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    _output_result(discover_queries()[options.name](spark, options.source), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the stored tables."""
    _output_result(
        run_sql_query(spark, options.source, options.statement, options.values), options
    )


def _ranking(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the filtered ranking as CSV."""
    ranking_filter = RankingFilter(
        options.indie_only,
        options.max_complexity,
        tuple(options.score_range),
        tuple(options.tag),
        options.match,
    )
    export_ranking(
        spark,
        options.source,
        options.target,
        ranking_filter,
        options.rows,
        options.stored,
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the stored tables between folders or JDBC URLs, keeping rejected rows in a folder."""
    for summary in migrate_tables(
        *_open_stores(spark, options), TableFolder(spark, options.rejects)
    ):
        print(json.dumps(summary._asdict()))


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """List where the copy in a folder or at a JDBC URL differs from its source."""
    _output_result(reconcile_tables(*_open_stores(spark, options)), options)


def _export_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the stored tables at a JDBC URL as CSV."""
    database = _open_database(spark, options.source, options.source_properties)
    print(json.dumps(export_database(database, options.target)))


def _open_stores(spark: SparkSession, options: argparse.Namespace) -> list[Store]:
    store_configs = (options.source, options.source_properties), (
        options.target,
        options.target_properties,
    )
    return [
        (
            _open_database(spark, uri, properties_path)
            if uri.startswith("jdbc:")
            else TableFolder(spark, uri)
        )
        for uri, properties_path in store_configs
    ]


def _open_database(
    spark: SparkSession, url: str, properties_path: Path | None
) -> Database:
    return Database(
        spark, url, json.loads(properties_path.read_text()) if properties_path else {}
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        write_csv(result, options.csv)
    else:
        result.show(options.show, truncate=60)
