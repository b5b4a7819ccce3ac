"""Lake table size, history and write rate reports, derived from commit logs alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import rate_per_second
from wickline.operators.ordering import last_per_key
from wickline.operators.scans import (
    running_max,
    running_min,
    running_sum,
    add_running_aggregates,
)
from wickline.sources.commit_log import commit_version, parse_log_actions

_LOG_ORDER = ["version", "line_no"]


def summarize_writes(log_lines: DataFrame) -> DataFrame:
    """Summarize total records added and write rates per table.

    Removals aren't subtracted, so for a merged table this is write volume; see `live_files`.
    """
    added_ms = F.nullifzero("added_ms")
    span_ms = F.max(added_ms) - F.min(added_ms)
    return (
        parse_log_actions(log_lines)
        .groupBy("table_path")
        .agg(
            F.sum("records").alias("total_records"),
            F.count(added_ms).alias("add_actions"),
            F.min(added_ms).alias("first_ms"),
            F.max(added_ms).alias("last_ms"),
            (span_ms / 1000).alias("span_seconds"),
            rate_per_second(F.sum("records"), span_ms * 1e3, 1).alias(
                "records_per_sec"
            ),
            rate_per_second(F.count(added_ms), span_ms * 1e3, 3).alias(
                "commits_per_sec"
            ),
        )
    )


def live_files(log_lines: DataFrame) -> DataFrame:
    """Compute each table's current size from the files whose latest action is an add."""
    # Lines without a file are grouped under the null path and still count toward the latest version.
    actions = parse_log_actions(log_lines.filter(commit_version().isNotNull())).drop(
        "added_ms"
    )
    is_live = F.col("is_add")
    return (
        last_per_key(actions, ["table_path", "path"], _LOG_ORDER)
        .groupBy("table_path")
        .agg(
            F.max("version").alias("latest_version"),
            F.count_if(is_live).alias("live_files"),
            F.count_if(~is_live & F.isnotnull("path")).alias("dead_files"),
            _sum_if(is_live, "records").alias("live_records"),
            _sum_if(is_live, "bytes").alias("live_bytes"),
        )
    )


def commit_history(log_lines: DataFrame) -> DataFrame:
    """Count files and records added and removed per table version, with a running record total.

    Remove actions have no record count, so it is taken from the file's most recent preceding add.
    """
    commit_lines = log_lines.filter(commit_version().isNotNull())
    is_add = F.col("is_add")
    actions = add_running_aggregates(
        parse_log_actions(commit_lines)
        .filter(F.isnotnull("path"))
        .drop("added_ms", "bytes"),
        keys=["table_path", "path"],
        order=_LOG_ORDER,
        last_add=running_max(F.when(is_add, F.struct(*_LOG_ORDER, "records"))),
    )
    commits = commit_lines.select("table_path", commit_version().alias("version"))
    changes = (
        actions.unionByName(commits, allowMissingColumns=True)
        .groupBy("table_path", "version")
        .agg(
            F.count_if(is_add).alias("files_added"),
            F.count_if(~is_add).alias("files_removed"),
            _sum_if(is_add, "records").alias("records_added"),
            _sum_if(~is_add, "last_add.records").alias("records_removed"),
        )
    )
    net_change = F.col("records_added") - F.col("records_removed")
    return add_running_aggregates(
        changes, ["table_path"], ["version"], net_records=running_sum(net_change)
    )


def drain_throughput(publish_log: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Measure how long each load run's table took to grow by the number of records published.

    To avoid a join, runs and add actions are unioned and sorted twice per table. Sorting by time
    gives each run's baseline running total. Sorting by size finds the earliest time the total
    reached that baseline plus the run's message count. If a negative record count lowers the
    total, each non-decreasing segment is searched separately.
    """
    runs = (
        publish_log.filter(F.col("run_mode") == "throughput")
        .groupBy("run_id", "table_path")
        .agg(
            F.count("*").alias("produced_records"), F.min("sent_at").alias("started_at")
        )
        .withColumn("added_ms", F.unix_millis("started_at"))
    )
    added_records = (
        parse_log_actions(log_lines)
        .filter(F.isnotnull("added_ms"))
        .groupBy("table_path", "added_ms")
        .agg(F.sum("records").alias("records"))
    )
    runs_last = F.asc_nulls_first("run_id")
    segment_id = running_sum((F.zeroifnull("records") < 0).cast("long"))
    by_time = add_running_aggregates(
        added_records.unionByName(runs, allowMissingColumns=True),
        keys=["table_path"],
        order=["added_ms", runs_last],
        total=running_sum(F.zeroifnull("records")),
        stretch=segment_id,
        last_stretch=segment_id.overall(),
    )
    is_add = F.isnull("run_id")
    end_segment = F.when(is_add, F.col("stretch")).otherwise(F.col("last_stretch"))
    timestamped_total = F.when(is_add, F.struct("added_ms", "total"))
    segment_rows = by_time.withColumn(
        "stretch", F.explode(F.sequence("stretch", end_segment))
    )
    by_size = add_running_aggregates(
        segment_rows.withColumn(
            "level", F.col("total") + F.zeroifnull("produced_records")
        ),
        keys=["table_path", "stretch"],
        order=[F.desc("level"), runs_last, "added_ms"],
        reached=running_min(timestamped_total),
        final=running_max(timestamped_total).overall(),
    )
    run_results = (
        by_size.filter(~is_add)
        .groupBy(*runs.columns, "total")
        .agg(F.min("reached").alias("reached"), F.max("final").alias("final"))
    )

    end_state = F.coalesce(
        "reached", F.when(F.col("final.added_ms") > F.col("added_ms"), F.col("final"))
    )
    processed_records = F.zeroifnull(end_state["total"] - F.col("total"))
    elapsed_micros = F.try_multiply(end_state["added_ms"], F.lit(1000)) - F.unix_micros(
        "started_at"
    )
    return run_results.select(
        "run_id",
        "table_path",
        "produced_records",
        processed_records.alias("processed_records"),
        F.isnotnull("reached").alias("drained"),
        (elapsed_micros / 1e6).alias("elapsed_seconds"),
        rate_per_second(processed_records, elapsed_micros, 1).alias("records_per_sec"),
    )


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(column_name))))
