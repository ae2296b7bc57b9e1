"""Command-line interface for schedulers. Each command exits with 0 if all of its work succeeded."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from quayside import jobs
from quayside.plans.backfill import Backfill
from quayside.plans.chunks import Period
from quayside.plans.transfers import (
    copy_new_rows,
    copy_table,
    fetch_files,
    offered_files,
)
from quayside.serving.views import ServingView
from quayside.session import build_session
from quayside.sinks.table import Table
from quayside.sources.database import Database
from quayside.storage import META_FOLDER, subpath
from quayside.streaming.feed import Feed
from quayside.streaming.many_feeds import ingest_feeds

_FUNCTION_FIELDS = {"prepare", "transform", "handler"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a session if ``spark`` is not given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    return options.run(spark or build_session(options.master), options) or 0


def load_feeds(path: Path) -> dict[str, Feed]:
    """Load feeds from a JSON mapping of names to ``Feed`` fields; functions use ``module:name``."""
    feeds = {}
    for name, feed_config in json.loads(path.read_text(encoding="utf-8")).items():
        for key in _FUNCTION_FIELDS & set(feed_config):
            feed_config[key] = pkgutil.resolve_name(feed_config[key])
        feeds[name] = Feed(**feed_config)
    return feeds


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    reports = ingest_feeds(
        spark, load_feeds(options.config), options.at_once, options.labels
    )
    for report in reports:
        print(json.dumps(report._asdict()))
    return int(any(report.status != "ok" for report in reports))


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    fetched_df = fetch_files(
        offered_files(spark, options.source), options.landing, options.marks
    )
    print(f"fetched {fetched_df.count()} files")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "delimiter": options.delimiter,
        "overflow": "cut" if options.cut else "error",
    }
    view = ServingView(
        spark, options.path, options.format, layout=options.layout, **settings
    )
    if options.column:
        view.schema = dict(options.column)
    elif options.lossless:
        view.fit_to_data()
    view.publish(options.view)


def _copy_table(spark: SparkSession, options: argparse.Namespace) -> None:
    secrets = {key: os.environ[env_var] for key, env_var in options.secret}
    database = Database(spark, options.url, {**dict(options.option), **secrets})
    if options.new_by is None:
        copy_table(
            database, options.table, options.target, options.split_by, options.splits
        )
        return
    copy_new_rows(
        database,
        options.table,
        Table(spark, options.target),
        subpath(options.target, META_FOLDER, "marks"),
        time=options.new_by,
        keys=options.keys,
        split_by=options.split_by,
        splits=options.splits,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    period = Period(options.start, options.end, timedelta(days=options.step_days))
    backfill = Backfill(spark, options.target, period, options.time)
    source_df = spark.read.load(options.source, options.format)
    if options.reload:
        backfill.load(source_df, options.reload)
    elif options.refresh:
        backfill.refresh(source_df)
    else:
        backfill.resume(source_df, options.chunks_per_step)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    print(f"merged {Table(spark, options.table).compact()} small files")


def _describe_jobs() -> str:
    """Return the name and summary of every job that the ``job`` command can run."""
    entries = []
    for _, module, _ in pkgutil.iter_modules(jobs.__path__):
        members = vars(pkgutil.resolve_name(f"{jobs.__name__}.{module}"))
        for name, member in members.items():
            if (
                inspect.isfunction(member)
                and not name.startswith("_")
                and _is_job(member)
            ):
                entries.append(
                    f"{module}.{name}\n    {inspect.getdoc(member).splitlines()[0]}"
                )
    return "\n".join(entries)


def _is_job(func: Callable) -> bool:
    params = inspect.signature(func).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = pkgutil.resolve_name(f"{jobs.__name__}.{options.name}")(
        spark, options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True)
    pair_opts = {"nargs": 2, "action": "append", "default": []}

    command = subparsers.add_parser(
        "ingest", help="load what is new for every configured feed"
    )
    command.add_argument("config", type=Path, help="a JSON file of feeds by name")
    command.add_argument(
        "--at-once", type=int, default=4, help="tables loaded side by side"
    )
    command.add_argument(
        "--labels", type=json.loads, help="a JSON object of columns to add"
    )
    command.set_defaults(run=_ingest)

    command = subparsers.add_parser(
        "fetch", help="copy the files modified since the last fetch"
    )
    command.add_argument("source", help="the sender's folder")
    command.add_argument("landing")
    command.add_argument(
        "marks", help="the folder that keeps the time of the last fetch"
    )
    command.set_defaults(run=_fetch)

    command = subparsers.add_parser(
        "publish", help="create or replace a view over stored files"
    )
    command.add_argument("path")
    command.add_argument("view")
    command.add_argument("--format", default="parquet")
    command.add_argument("--delimiter", default=",")
    command.add_argument(
        "--layout", choices=["drifting", "fixed", "lines"], default="drifting"
    )
    command.add_argument(
        "--column", metavar=("NAME", "TYPE"), help="serve only these", **pair_opts
    )
    command.add_argument(
        "--lossless", action="store_true", help="fit the types to the data"
    )
    command.add_argument("--cut", action="store_true", help="cut text that is too long")
    command.set_defaults(run=_publish)

    command = subparsers.add_parser(
        "copy-table", help="store a table of a SQL database as files"
    )
    command.add_argument("url", help="the JDBC URL")
    command.add_argument("table")
    command.add_argument("target")
    command.add_argument(
        "--split-by", help="a number or time column to read in parallel by"
    )
    command.add_argument(
        "--splits",
        type=json.loads,
        default=8,
        help="how many ranges, or a JSON list of cuts",
    )
    command.add_argument(
        "--new-by", help="copy only rows that this time column shows to be new"
    )
    command.add_argument(
        "--keys", nargs="+", help="the key of new rows; by default all columns"
    )
    command.add_argument(
        "--option", metavar=("KEY", "VALUE"), help="a JDBC option", **pair_opts
    )
    command.add_argument(
        "--secret",
        metavar=("KEY", "VARIABLE"),
        help="a JDBC option from the environment",
        **pair_opts,
    )
    command.set_defaults(run=_copy_table)

    command = subparsers.add_parser(
        "backfill", help="load the unfinished chunks of a period"
    )
    command.add_argument("source")
    command.add_argument("target")
    command.add_argument("--format", default="parquet")
    command.add_argument(
        "--time", required=True, help="the column that decides a row's chunk"
    )
    command.add_argument("--start", required=True, type=datetime.fromisoformat)
    command.add_argument("--end", required=True, type=datetime.fromisoformat)
    command.add_argument("--step-days", required=True, type=float)
    command.add_argument(
        "--chunks-per-step", type=int, help="record progress this often"
    )
    command.add_argument(
        "--reload", type=int, nargs="+", help="load just these chunks again"
    )
    command.add_argument(
        "--refresh", action="store_true", help="load the chunks that changed"
    )
    command.set_defaults(run=_backfill)

    command = subparsers.add_parser("compact", help="merge the small files of a table")
    command.add_argument("table")
    command.set_defaults(run=_compact)

    command = subparsers.add_parser(
        "job",
        help="run one of the station network's jobs",
        epilog=_describe_jobs(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", help="module and function, such as orders.ingest_csv_orders"
    )
    command.add_argument("data_dir", help="the folder of the archived tables")
    command.add_argument(
        "--output", help="a new folder for the result; else its start is shown"
    )
    command.set_defaults(run=_job)
    return parser
