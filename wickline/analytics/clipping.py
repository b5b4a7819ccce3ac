"""Iterative sigma clipping to detect outlier trades that are masked by larger outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import MINUTE
from wickline.operators.anomalies import AnomalyDetector
from wickline.operators.joins import lookup_join
from wickline.operators.moments import Moments
from wickline.operators.trades import notional
from wickline.operators.windows import TimeWindows
from wickline.storage import checkpoint_to_shared_dir

_GROUP_KEYS = ["symbol", "window_start"]
_OUTPUT_COLUMNS = ["trade_id", *_GROUP_KEYS, "notional", "round_no", "zscore"]


def find_clipped_outliers(
    trades: DataFrame,
    detector: AnomalyDetector = AnomalyDetector(TimeWindows(5 * MINUTE, 5 * MINUTE)),
    max_passes: int = 10,
    largest_local_group: int = 100_000,
) -> DataFrame:
    """Return the trades removed by sigma clipping, with the pass number and z-score at removal.

    Each pass recomputes z-scores over a window's remaining trades and removes those the detector
    flags. Non-skewed windows complete all passes after a single shuffle. Windows with more than
    ``largest_local_group`` trades stay distributed across tasks and are aggregated once per pass.
    """
    if detector.windows.overlap:
        raise ValueError("clipping needs windows that don't overlap")
    window_start = detector.windows.pane("event_time").alias("window_start")
    notionals = checkpoint_to_shared_dir(
        trades.select("trade_id", "symbol", window_start, notional().alias("notional"))
    )
    group_counts = notionals.groupBy(*_GROUP_KEYS).count()
    skewed_keys = checkpoint_to_shared_dir(
        group_counts.filter(F.col("count") > largest_local_group).select(*_GROUP_KEYS)
    )
    skewed_count = skewed_keys.count()
    if not skewed_count:
        return _clip_local(notionals, detector, max_passes)
    non_skewed_trades = lookup_join(
        notionals, skewed_keys, _GROUP_KEYS, skewed_count, "left_anti"
    )
    skewed_trades = checkpoint_to_shared_dir(
        lookup_join(notionals, skewed_keys, _GROUP_KEYS, skewed_count, "left_semi")
    )
    return _clip_local(non_skewed_trades, detector, max_passes).unionByName(
        _clip_distributed(skewed_trades, skewed_count, detector, max_passes)
    )


def _clip_local(
    trades: DataFrame, detector: AnomalyDetector, max_passes: int
) -> DataFrame:
    window_spec = Window.partitionBy(*_GROUP_KEYS)
    remaining_moments = Moments.unpack("left")
    is_retained = F.isnull("round_no")
    scored_trades = trades.withColumns(
        {"round_no": F.lit(None).cast("int"), "zscore": F.lit(None).cast("double")}
    )
    group_stats = {
        "left": Moments.of(F.when(is_retained, F.col("notional")), window_spec).pack(),
        "last_removal": F.zeroifnull(F.max("round_no").over(window_spec)),
    }
    updated_zscore = F.when(
        is_retained, remaining_moments.zscore(F.col("notional"))
    ).otherwise(F.col("zscore"))
    is_flagged = detector.flags(remaining_moments.size, F.col("zscore"))
    for pass_no in range(1, max_passes + 1):
        # A window with no removals in the previous pass has converged, so drop its retained trades.
        scored_trades = (
            scored_trades.withColumns(group_stats)
            .filter(~is_retained | (F.col("last_removal") == pass_no - 1))
            .withColumn("zscore", updated_zscore)
            .withColumn("round_no", F.coalesce("round_no", F.when(is_flagged, pass_no)))
        )
    return scored_trades.filter(~is_retained).select(*_OUTPUT_COLUMNS)


def _clip_distributed(
    trades: DataFrame, group_count: int, detector: AnomalyDetector, max_passes: int
) -> DataFrame:
    """Clip skewed windows, storing only their per-pass moments and deriving outliers from those."""
    trade_notional = F.col("notional")

    def is_outlier(packed_moments: Column) -> Column:
        moments = Moments.unpack(packed_moments)
        return detector.flags(moments.size, moments.zscore(trade_notional))

    pass_moments = F.array(Moments.of(trade_notional).pack())
    history = checkpoint_to_shared_dir(
        trades.groupBy(*_GROUP_KEYS).agg(pass_moments.alias("passes"))
    )
    for _ in range(max_passes - 1):
        remaining_trades = lookup_join(
            trades, history, _GROUP_KEYS, group_count
        ).filter(~F.exists("passes", is_outlier))
        latest_moments = remaining_trades.groupBy(*_GROUP_KEYS).agg(
            pass_moments.alias("latest")
        )
        updated_passes = F.concat("passes", "latest").alias("passes")
        history = checkpoint_to_shared_dir(
            history.join(latest_moments, _GROUP_KEYS).select(
                *_GROUP_KEYS, updated_passes
            )
        )

    removal_pass = F.array_position(F.transform("passes", is_outlier), True).cast("int")
    removal_moments = Moments.unpack(F.get("passes", F.col("round_no") - 1))
    return (
        lookup_join(trades, history, _GROUP_KEYS, group_count)
        .withColumn("round_no", removal_pass)
        .filter(F.col("round_no") > 0)
        .withColumn("zscore", removal_moments.zscore(trade_notional))
        .select(*_OUTPUT_COLUMNS)
    )
