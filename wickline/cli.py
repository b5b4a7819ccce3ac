"""Market-trade analytics on Spark: produce trades, run the streaming jobs, and query results."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import maintenance
from wickline.operators.changes import ANOMALIES, CANDLES
from wickline.plans.catalog import JOBS
from wickline.reports import lake
from wickline.schemas import VENUE_MESSAGE
from wickline.serving import api
from wickline.session import build_session
from wickline.settings import load_settings
from wickline.sources.commit_log import read_commit_logs
from wickline.sources.recordings import read_lines
from wickline.sources.tables import stream_parquet
from wickline.streaming.backfill import backfill, read_raw_history
from wickline.streaming.producer import replay_trades, start_producer
from wickline.streaming.runner import JobFailed, supervise_queries
from wickline.streaming.service import STREAMING_JOBS, run_service
from wickline.streaming.store import Store

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(words: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job or the status check fails, and 2 on misuse."""
    parser = _build_parser()
    arguments = parser.parse_args(words)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except (ValueError, FileNotFoundError) as mistake:
        parser.error(str(mistake))
    except JobFailed as failure:
        log.error("%s: %s", failure, failure.__cause__)
        return 1


def _jobs(arguments: Arguments) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job)}")


def _run(arguments: Arguments) -> None:
    """Run a ready-made job over a folder of tables."""
    _save_or_show(
        JOBS[arguments.job](_create_session(arguments), arguments.data_dir), arguments
    )


def _produce(arguments: Arguments) -> None:
    """Publish the trades in the venue messages that land in a folder."""
    store = _create_store(arguments)
    intake_bytes = store.settings.intake_bytes
    landed = stream_parquet(store.spark, VENUE_MESSAGE, arguments.landing, intake_bytes)
    supervise_queries(start_producer(store, landed))


def _replay(arguments: Arguments) -> None:
    """Publish the trades in recorded JSON-lines files, in event-time order."""
    store = _create_store(arguments)
    symbols = store.spark.createDataFrame(zip(arguments.symbols), "symbol string")
    trades = replay_trades(
        store.topic, read_lines(store.spark, *arguments.files), symbols
    )
    log.info("published %d trades", trades.count())


def _stream(arguments: Arguments) -> None:
    """Run the raw, candle and anomaly jobs on the topic, or else the streaming jobs named."""
    run_service(_create_store(arguments), arguments.jobs)


def _backfill(arguments: Arguments) -> None:
    """Rebuild candles and anomalies from the raw table, while their streaming jobs are stopped."""
    store = _create_store(arguments)
    backfill(store, read_raw_history(store, arguments.between), arguments.between)


def _compact(arguments: Arguments) -> None:
    """Copy the raw table, which has small files from every batch, into large files by day."""
    raw = _create_store(arguments).raw_trades.read()
    _save_or_show(maintenance.compact_raw_trades(raw, arguments.copy), arguments)


def _status(arguments: Arguments) -> int:
    """Count the stored candles and anomalies, and fail unless a candle has landed."""
    store = _create_store(arguments)
    stored = (store.serving_table(kind).read() for kind in (CANDLES, ANOMALIES))
    counts = api.result_counts(*stored).first()
    print(f"{counts.candle_count} candles, {counts.anomaly_count} anomalies")
    return 0 if counts.passed else 1


def _summary(arguments: Arguments) -> None:
    """Show each symbol's newest stored candle."""
    candles = _create_store(arguments).serving_table(CANDLES).read(arguments.since)
    _save_or_show(api.build_ticker(candles).orderBy("symbol"), arguments)


def _candles(arguments: Arguments) -> None:
    """Show the newest stored candles of one symbol."""
    table = _create_store(arguments).serving_table(CANDLES)
    candles = table.read_newest(
        arguments.rows, api.matches_symbol(arguments.symbol), arguments.since
    )
    _save_or_show(
        api.symbol_candles(candles, arguments.symbol, arguments.rows), arguments
    )


def _anomalies(arguments: Arguments) -> None:
    """Show the newest stored anomalies."""
    table = _create_store(arguments).serving_table(ANOMALIES)
    anomalies = table.read_newest(arguments.rows, F.lit(True), arguments.since)
    _save_or_show(api.recent_anomalies(anomalies, arguments.rows), arguments)


def _lake(arguments: Arguments) -> None:
    """Show the size and write rates of Delta tables, from their commit logs alone."""
    lines = read_commit_logs(_create_session(arguments), *arguments.tables)
    _save_or_show(
        lake.summarize_writes(lines).join(lake.live_files(lines), "table_path", "left"),
        arguments,
    )


def _create_session(arguments: Arguments) -> SparkSession:
    return build_session(master=arguments.master, options=dict(arguments.conf))


def _create_store(arguments: Arguments) -> Store:
    settings = load_settings(arguments.settings)
    drain = getattr(arguments, "drain", False)
    return Store(
        _create_session(arguments), settings.for_backlog() if drain else settings
    )


def _save_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=False)


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    shared = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    spark, settings, drain, report, recent = shared
    spark.add_argument("--master", help="the cluster, unless spark-submit names it")
    spark.add_argument(
        "--conf", type=_option, action="append", default=[], metavar="KEY=VALUE"
    )
    settings.add_argument("settings", help="a TOML file")
    drain.add_argument(
        "--drain", action="store_true", help="take all that waits at once and stop"
    )
    report.add_argument("--rows", type=int, default=20, help="how many rows to show")
    report.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    recent.add_argument("--since", type=_instant, help="leave older windows unread")

    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def command(
        handler: Callable, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        added = commands.add_parser(
            name, parents=groups, help=purpose, description=purpose
        )
        added.set_defaults(command=handler)
        return added

    command(_jobs)
    run = command(_run, spark, report)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="a folder of tables called NAME.parquet")
    command(_produce, spark, settings, drain).add_argument(
        "landing", help="Parquet file or folder"
    )
    replaying = command(_replay, spark, settings)
    replaying.add_argument("files", nargs="+", help="files, folders or globs")
    replaying.add_argument("--symbols", nargs="+", required=True)
    command(_stream, spark, settings, drain).add_argument(
        "jobs", nargs="*", help=", ".join(STREAMING_JOBS)
    )
    command(_backfill, spark, settings).add_argument(
        "--between",
        nargs=2,
        type=_instant,
        metavar=("FROM", "UNTIL"),
        help="UTC unless zoned",
    )
    command(_compact, spark, settings, report).add_argument(
        "copy", help="the copy's folder"
    )
    command(_status, spark, settings)
    command(_summary, spark, settings, report, recent)
    command(_candles, spark, settings, report, recent).add_argument("symbol")
    command(_anomalies, spark, settings, report, recent)
    command(_lake, spark, report).add_argument(
        "tables", nargs="+", help="the tables' folders"
    )
    return parser
