"""Streaming service that runs the raw trade, candle, anomaly or other jobs concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.operators.changes import ANOMALIES, CANDLES
from wickline.settings import Settings
from wickline.streaming import ingest, market, terminal, trades
from wickline.streaming.progress import ProgressRecorder, get_progress_table
from wickline.streaming.runner import supervise_queries
from wickline.streaming.store import Store

log = logging.getLogger(__name__)

# In startup order: trade_alerts reads unique_trades, and the last three jobs read the change feed.
STREAMING_JOBS: dict[str, Callable[[Store], StreamingQuery]] = {
    "raw_trades": ingest.start_raw_ingest,
    "candles": market.start_candles,
    "anomalies": market.start_anomalies,
    "message_quality": ingest.start_quality_monitor,
    "trades": ingest.start_trade_loader,
    "closed_candles": market.start_closed_candles,
    "closed_anomalies": market.start_closed_anomalies,
    "bursts": market.start_bursts,
    "unique_trades": trades.start_unique_trades,
    "trade_alerts": market.start_trade_alerts,
    "watchlist": terminal.WATCHLIST.follow_feed,
    "charts": terminal.CHARTS.follow_feed,
    "anomaly_feed": terminal.ANOMALY_FEED.follow_feed,
}


def default_jobs(settings: Settings) -> list[str]:
    return [
        "raw_trades",
        "candles",
        *(["anomalies"] if settings.anomalies_enabled else []),
    ]


def start_service(store: Store, jobs: Sequence[str] = ()) -> list[StreamingQuery]:
    """Start the given jobs, or the defaults. If one fails to start, stop those already started.

    Each job reads its source independently and has its own checkpoint, so one can be reset or lag
    without blocking the others.
    """
    selected_jobs = set(jobs or default_jobs(store.settings))
    if unknown_jobs := selected_jobs - set(STREAMING_JOBS):
        raise ValueError(
            f"jobs must be among {', '.join(STREAMING_JOBS)}, not {sorted(unknown_jobs)}"
        )
    queries = []
    with ExitStack() as cleanup_stack:
        for name, start_job in STREAMING_JOBS.items():
            if name in selected_jobs:
                queries.append(start_job(store))
                cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    log.info("started %s", ", ".join(query.name for query in queries))
    return queries


def run_service(store: Store, jobs: Sequence[str] = ()) -> None:
    """Run until a job fails or, if no trigger interval is set, until the backlog is processed."""
    if not store.settings.progress_enabled:
        supervise_queries(*start_service(store, jobs))
        return
    with ProgressRecorder(get_progress_table(store)) as recorder:
        queries = start_service(store, jobs)
        try:
            supervise_queries(*queries, on_poll=lambda: recorder.flush(queries))
        finally:
            recorder.flush(queries)


def replay_micro_batches(
    store: Store,
    messages: DataFrame,
    boundaries: Sequence[datetime],
    jobs: Sequence[str] = (),
) -> None:
    """Replay historical messages through the jobs in micro-batches split at ``boundaries``.

    All messages are appended to the store's file topic, batched by arrival time. Which trades are
    late and which alerts are provisional then depends only on the boundaries, not on processing
    speed, so lateness and detector settings can be tested reproducibly.
    """
    arrival_time = F.col("kafka_timestamp")
    for start, end in pairwise([None, *sorted(boundaries), None]):
        batch_df = messages if start is None else messages.filter(arrival_time >= start)
        if store.topic.append(
            batch_df if end is None else batch_df.filter(arrival_time < end)
        ):
            run_service(Store(store.spark, store.settings.for_backlog()), jobs)


def count_output_rows(store: Store) -> DataFrame:
    """Return the row count of each of the service's four outputs."""
    outputs = {
        "raw_trades": store.raw_trades,
        "dead_letters": store.dead_letters,
        "candles": store.serving_table(CANDLES),
        "anomalies": store.serving_table(ANOMALIES),
    }
    counts = [
        table.read().agg(
            F.lit(name).alias("output_name"), F.count("*").alias("row_count")
        )
        for name, table in outputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)
