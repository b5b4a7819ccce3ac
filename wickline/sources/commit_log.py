"""Read Delta JSON commit logs and parse their file actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.json import expand_struct, whole_object
from wickline.schemas import STRING, LONG, struct_of
from wickline.sources.recordings import read_lines

_LOG_FOLDER = "/_delta_log/"
_ACTION_SCHEMA = struct_of(
    add=struct_of(path=STRING, size=LONG, modificationTime=LONG, stats=STRING),
    remove=struct_of(path=STRING),
)
_STATS_SCHEMA = struct_of(numRecords=LONG)


def read_commit_logs(spark: SparkSession, *table_paths: str) -> DataFrame:
    """Read each table's commit log as numbered lines. A table without a log yields no rows."""
    patterns = [f"{path.rstrip('/')}{_LOG_FOLDER}*.json" for path in table_paths]
    return read_lines(spark, *patterns).select(
        F.substring_index("file_name", _LOG_FOLDER, 1).alias("table_path"),
        F.substring_index("file_name", "/", -1).alias("file_name"),
        "line_no",
        "line",
    )


def commit_version() -> Column:
    """Extract the commit version from ``file_name``; null for checksums and incomplete commits."""
    return F.regexp_extract("file_name", r"^(\d{20})\.json\z", 1).try_cast("long")


def parse_log_actions(lines: DataFrame) -> DataFrame:
    """Parse add and remove actions, returning one row per log line.

    Only lines from ``.json`` files are parsed. ``path`` is null for a line with neither action.
    ``records`` and ``bytes`` default to 0 unless an add action provides them.
    """
    json_line = F.when(F.col("file_name").endswith(".json"), F.col("line"))
    parsed_df = lines.select(
        "*", expand_struct(whole_object(json_line, _ACTION_SCHEMA))
    )
    return parsed_df.select(
        "table_path",
        commit_version().alias("version"),
        "line_no",
        F.coalesce("add.path", "remove.path").alias("path"),
        F.col("add.path").isNotNull().alias("is_add"),
        F.col("add.modificationTime").alias("added_ms"),
        F.zeroifnull(
            whole_object(F.col("add.stats"), _STATS_SCHEMA)["numRecords"]
        ).alias("records"),
        F.zeroifnull("add.size").alias("bytes"),
    )
