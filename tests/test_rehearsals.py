"""Check streaming jobs run over fixed micro-batches against results derived from those batches."""

import statistics
from bisect import bisect_right
from collections import defaultdict

from tests.support import (
    TableFolder,
    assert_same_rows,
    time_at,
    make_df,
    group_rows,
    make_message,
    collect_rows,
    make_trade,
)
from wickline.functions.times import MINUTE
from wickline.plans.catalog import JOBS
from wickline.plans.runs import BATCH_STARTS
from wickline.plans.statements import expand_includes, load_statement
from wickline.schemas import TOPIC_MESSAGE
from wickline.sources.tables import table_path

ALERT = ["symbol", "window_start", "action", "zscore"]
TIMED_MESSAGES = (
    "FROM {{accepted_messages}} WHERE trade_ts IS NOT NULL ORDER BY kafka_timestamp"
)


def split_into_batches(messages: list[dict]) -> list[list[dict]]:
    with_batch_ids = (
        {**m, "n": bisect_right(BATCH_STARTS, m["kafka_timestamp"])} for m in messages
    )
    return [rows for _, rows in sorted(group_rows(with_batch_ids, "n").items())]


def drop_late_messages(messages: list[dict]) -> list[list[dict]]:
    """Return each batch's messages that are newer than the 15-second watermark from prior batches."""
    max_trade_ts, on_time_batches = 0, []
    for batch in split_into_batches(messages):
        on_time_batches.append(
            [row for row in batch if row["trade_ts"] + 15_000 > max_trade_ts]
        )
        max_trade_ts = max(max_trade_ts, *(row["trade_ts"] for row in batch))
    return on_time_batches


def reference_alerts(messages: list[dict]) -> list[dict]:
    seen_ids = set()
    notionals = defaultdict(list)
    active_alert_keys = set()
    alerts = []
    for batch in drop_late_messages(messages):
        updated_keys = set()
        for row in batch:
            if row["trade_id"] not in seen_ids:
                seen_ids.add(row["trade_id"])
                minute = row["event_time"].replace(second=0, microsecond=0)
                for key in (
                    (row["symbol"], minute - offset * MINUTE) for offset in range(5)
                ):
                    notionals[key].append(row["price"] * row["quantity"])
                    updated_keys.add(key)
        for key in updated_keys:
            if len(notionals[key]) < 20 or len(set(notionals[key])) < 2:
                continue
            zscore = (
                max(notionals[key]) - statistics.mean(notionals[key])
            ) / statistics.stdev(notionals[key])
            if zscore >= 3 or key in active_alert_keys:
                action = (
                    "withdrawn"
                    if zscore < 3
                    else "revised" if key in active_alert_keys else "raised"
                )
                alerts.append(dict(zip(ALERT, (*key, action, zscore))))
                (active_alert_keys.add if zscore >= 3 else active_alert_keys.remove)(
                    key
                )
    return alerts


def test_raised_and_revised_alerts_match_reference(spark, sample_dir):
    sample = TableFolder("sample", sample_dir, spark)
    expected = reference_alerts(sample.query(expand_includes(TIMED_MESSAGES)))
    assert {"raised", "revised"} <= {alert["action"] for alert in expected}
    assert_same_rows(sample.run("stream_provisional_anomalies").select(ALERT), expected)


def test_alert_withdrawals_are_independent_of_shuffle_partition_count(spark, tmp_path):
    normal_trades = [
        make_trade(f"u{n}", n / 10, price=100.0 + n % 3) for n in range(20)
    ]
    large_trades = [
        make_trade(f"l{n}", 5 + 6 * min(n, 1), quantity=50.0) for n in range(9)
    ]
    timed_trades = [
        (row, time_at(row["trade_ts"] % 60_000 / 1000))
        for row in normal_trades + large_trades
    ]
    messages = (
        make_message(n, row, kafka_timestamp=ts)
        for n, (row, ts) in enumerate(timed_trades)
    )
    make_df(spark, messages, TOPIC_MESSAGE).write.parquet(
        table_path(tmp_path, "trade_topic")
    )
    expected = reference_alerts(
        [{**row, "kafka_timestamp": ts, "event_time": ts} for row, ts in timed_trades]
    )
    assert {alert["action"] for alert in expected} == {"raised", "withdrawn"}

    alert_logs = []
    for num_partitions in (2, 4):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        alert_logs.append(
            JOBS["stream_provisional_anomalies"](session, str(tmp_path)).toArrow()
        )
    assert_same_rows(*alert_logs)
    assert_same_rows(alert_logs[0].select(ALERT), expected)


def test_progress_metrics_account_for_all_batches_and_late_messages(folder):
    progress_rows = collect_rows(
        folder.run("stream_batch_progress").sort_by("batch_id")
    )
    progress_by_job = group_rows(
        (row for row in progress_rows if row["rows_read"]), "job"
    )

    def get_metric_values(job: str, metric: str) -> list[int]:
        return [row[metric] for row in progress_by_job.get(job, [])]

    batch_sizes = list(
        map(
            len,
            split_into_batches(folder.query("SELECT kafka_timestamp FROM trade_topic")),
        )
    )
    for job in ("raw_trades", "candles", "anomalies"):
        assert get_metric_values(job, "rows_read") == batch_sizes
    expected_trades = folder.query(load_statement("stream_raw_trades"))
    assert sum(get_metric_values("raw_trades", "rows_written")) == len(expected_trades)
    timed_messages = folder.query(expand_includes(TIMED_MESSAGES))
    # Duplicates of a late trade in the same task are dropped before late rows are counted.
    max_late_rows = len(timed_messages) - sum(
        map(len, drop_late_messages(timed_messages))
    )
    min_late_rows = sum(
        len(
            group_rows(batch, "trade_id").keys()
            - group_rows(on_time_rows, "trade_id").keys()
        )
        for batch, on_time_rows in zip(
            split_into_batches(timed_messages), drop_late_messages(timed_messages)
        )
    )
    assert (
        min_late_rows <= sum(get_metric_values("candles", "rows_late")) <= max_late_rows
    )
    if folder.kind == "sample":
        assert min_late_rows > 0 and all(get_metric_values("candles", "state_rows"))
