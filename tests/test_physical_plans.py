"""Check the physical plan properties that jobs rely on to scale to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from wickline.operators.joins import BROADCAST_ROWS, lookup_join
from wickline.operators.trades import select_accepted_trades, decode_messages
from wickline.plans.catalog import JOBS
from wickline.plans.runs import read_trade_history
from wickline.sources.tables import read_table, read_table_for_parsing, table_path
from wickline.sources.venues import normalize_venue_messages
from wickline.streaming.trades import unique_trades


def get_physical_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df) -> str:
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job, condition",
    [
        ("symbol_candles", "EqualTo(symbol,BTC-USD)"),
        ("dashboard_series", "GreaterThanOrEqual(window_start,"),
        ("dashboard_anomalies", "LessThanOrEqual(window_start,"),
        ("anomaly_count_24h", "GreaterThan(window_start,"),
        ("normalize_kraken", "EqualTo(venue,kraken)"),
        ("sliding_candles", "GreaterThan(price,0.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, edge_dir, job, condition):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", get_physical_plan(JOBS[job](spark, edge_dir), "formatted")
    )
    assert condition in pushed_filters


@pytest.mark.parametrize(
    "job, column",
    [
        ("offset_gaps", "msg_value"),
        ("approx_hot_keys", "msg_value"),
        ("venue_outages", "raw"),
        ("approx_notional_quantiles", "exchange"),
        ("rolling_volatility", "volume"),
    ],
)
def test_unused_columns_are_pruned(spark, edge_dir, job, column):
    read_schemas = re.findall(
        r"ReadSchema: .*", get_physical_plan(JOBS[job](spark, edge_dir), "formatted")
    )
    assert read_schemas and not any(f"{column}:" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("normalize_coinbase", 0),
        ("candle_integrity", 0),
        ("recent_anomalies", 0),
        ("symbol_summary", 1),
        ("chart_series", 1),
        ("rollup_candles", 1),
        ("running_vwap", 1),
        ("commit_log_summary", 1),
        ("fit_price_impact", 1),
    ],
)
def test_jobs_use_minimal_shuffles_and_no_python_udfs(spark, edge_dir, job, shuffles):
    plan = get_physical_plan(JOBS[job](spark, edge_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)


def test_messages_are_parsed_once_for_all_validation_rules(spark, edge_dir):
    messages_df = read_table(spark, edge_dir, "trade_topic")
    assert (
        get_physical_plan(select_accepted_trades(decode_messages(messages_df))).count(
            "from_json"
        )
        == 1
    )
    venue_messages_df = read_table(spark, edge_dir, "venue_messages")
    assert (
        get_physical_plan(normalize_venue_messages(venue_messages_df)).count("FileScan")
        == 1
    )


def test_deduplication_and_top_n_apply_window_group_limit_before_shuffle(
    spark, edge_dir
):
    for df in (
        read_trade_history(spark, edge_dir),
        JOBS["chart_series"](spark, edge_dir),
    ):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(df)
        )


def test_sliding_windows_explode_after_last_shuffle_without_trade_ids_or_sort(
    spark, edge_dir
):
    plan = get_physical_plan(JOBS["sliding_candles"](spark, edge_dir))
    after_last_shuffle = plan.partition("Exchange")[0]
    assert plan.count("Exchange") == 3 and "Generate explode" in after_last_shuffle
    assert not re.search("trade_id|Sort", after_last_shuffle)


def test_lookup_join_forces_broadcast_only_within_row_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    small_lookup_plan, large_lookup_plan = (
        get_physical_plan(
            lookup_join(session.range(9), session.range(3), ["id"], row_count)
        )
        for row_count in (BROADCAST_ROWS, BROADCAST_ROWS + 1)
    )
    assert "Broadcast" in small_lookup_plan and re.search(
        "SortMergeJoin.*_salt", large_lookup_plan
    )
    # For a large lookup table, only the bounded list of hot keys is broadcast.
    assert all(
        "_shares" in child
        for child in re.findall(r"BroadcastExchange.*\n(.*)", large_lookup_plan)
    )


def test_read_for_parsing_repartitions_single_file_but_not_directory(
    spark, large_dir, tmp_path
):
    single_file_df = read_table_for_parsing(spark, large_dir, "feed_frames")
    assert ("Exchange" in get_physical_plan(single_file_df)) == (
        spark.sparkContext.defaultParallelism > 2
    )
    single_file_df.write.parquet(table_path(tmp_path, "feed_frames"))
    assert "Exchange" not in get_physical_plan(
        read_table_for_parsing(spark, tmp_path, "feed_frames")
    )


@pytest.mark.parametrize("intake", [5000, 100_001, None])
def test_trades_are_deduplicated_locally_before_shuffle_at_any_intake_limit(
    make_store, intake
):
    plan = get_physical_plan(
        unique_trades(make_store(intake=intake, intake_bytes=intake))
    )
    assert re.search(
        r"Exchange hashpartitioning\(trade_id.*MapInArrow", plan, re.DOTALL
    )


def test_large_lookup_join_salts_and_replicates_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("wickline.operators.joins.ROWS_PER_SHARE", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(2000).selectExpr(
        "id AS row", "if(id % 2 = 0, 0, id) AS id"
    )
    joined_df = lookup_join(skewed_df, session.range(2000), ["id"], BROADCAST_ROWS + 1)
    partition_ids_df = joined_df.selectExpr("id", "spark_partition_id() AS task")
    rows = partition_ids_df.collect()
    assert len(rows) == 2000 and len({row.task for row in rows if row.id == 0}) > 3
    assert (
        count_operator_output_rows(
            "Generate", partition_ids_df._jdf.queryExecution().executedPlan()
        )
        == 2000 + 9
    )


def count_operator_output_rows(operator_name: str, node) -> int:
    """Sum the output row counts of all operators with the given name in an executed plan."""
    node_row_count = (
        node.metrics().apply("numOutputRows").value()
        if node.nodeName() == operator_name
        else 0
    )
    children = node.children()
    return node_row_count + sum(
        count_operator_output_rows(operator_name, children.apply(n))
        for n in range(children.size())
    )
