"""Shared configuration for the producer and all streaming jobs."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from pathlib import Path
from typing import Any

from wickline.functions.times import SECOND
from wickline.operators.anomalies import AnomalyDetector
from wickline.operators.candles import MINUTE_WINDOWS
from wickline.operators.windows import TimeWindows
from wickline.sources.venues import VENUES, validate_venues


@dataclass(frozen=True)
class Settings:
    """Pipeline settings, validated on construction so that a misconfigured job fails fast.

    Attributes:
        output: Root directory for all output tables.
        checkpoints: Root directory for job checkpoints; defaults to ``output``/checkpoints.
        sources: Venues whose landed messages the producer publishes.
        symbols: Per-venue allowlist of symbols to publish, in any notation. All symbols are
            published for a venue without a list.
        topic: Name of the trade topic.
        topic_path: Parquet file or directory backing the topic when Kafka is not used; defaults
            to ``output``/topic.
        topic_partitions: Number of topic partitions when Kafka is not used.
        kafka_servers: Kafka bootstrap servers for the trade topic and ``dead_letter_topic``.
        starting_offsets: Kafka offsets for a job without a checkpoint, such as ``earliest``.
        trigger: Micro-batch trigger interval; None to process the available data and stop.
        intake: Maximum Kafka messages per micro-batch; None for no limit.
        intake_bytes: Maximum bytes per micro-batch from a file source; None for no limit. Files
            are never split, and each batch reads at least one.
        state_partitions: Number of state store partitions, fixed at a job's first start. Defaults
            to the session's shuffle partitions, falling back to its core count.
        lateness: Watermark delay: how far a trade may lag the latest one before it is dropped.
        earliness: How far a trade's event time may exceed its arrival time before it is dropped;
            None for no limit. One future-dated trade would make all valid trades late.
        forget_ids: Whether trade ids are evicted from the deduplication state after ``lateness``.
            Retaining them also catches ids reused much later, but the state grows without bound.
        hourly_tables: Whether keyed tables are partitioned by hour rather than by day. A
            micro-batch rewrites every partition it touches.
        lake_enabled: Whether to write the raw table and the lake copies of the results.
        lake_format: ``parquet``, or ``delta`` if the session has the Delta Lake extension.
        jdbc_url: JDBC URL for the serving tables, which are stored as Parquet if unset.
        jdbc_properties: Connection properties such as ``user``, ``password`` and ``driver``.
        feed_enabled: Whether every change to a serving table is appended to a change feed.
        progress_enabled: Whether the service records micro-batch progress in a table.
    """

    output: str
    checkpoints: str | None = None
    sources: tuple[str, ...] = VENUES
    symbols: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    topic: str = "trades"
    topic_path: str | None = None
    topic_partitions: int = 3
    kafka_servers: str | None = None
    dead_letter_topic: str = "trades_dlq"
    starting_offsets: str = "latest"
    trigger: timedelta | None = 5 * SECOND
    intake: int | None = 5000
    intake_bytes: int | None = 1_000_000
    state_partitions: int | None = None
    lateness: timedelta = 15 * SECOND
    earliness: timedelta | None = None
    forget_ids: bool = True
    candles: TimeWindows = MINUTE_WINDOWS
    detector: AnomalyDetector = AnomalyDetector()
    anomalies_enabled: bool = True
    hourly_tables: bool = True
    lake_enabled: bool = True
    lake_format: str = "parquet"
    jdbc_url: str | None = field(default=None, repr=False)
    jdbc_properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    feed_enabled: bool = False
    progress_enabled: bool = False

    def __post_init__(self) -> None:
        validate_venues(self.sources)
        if self.symbols:
            validate_venues(list(self.symbols))
        for name in ("intake", "intake_bytes", "state_partitions"):
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.topic_partitions < 1:
            raise ValueError("a topic needs at least 1 partition")
        if self.lateness < timedelta(0):
            raise ValueError("lateness can't be negative")
        if self.lake_format not in ("parquet", "delta"):
            raise ValueError(
                f"lake_format must be parquet or delta, not {self.lake_format!r}"
            )

    def path(self, table: str) -> str:
        return f"{self.output}/{table}"

    def checkpoint_path(self, job: str) -> str:
        return f"{self.checkpoints or self.path('checkpoints')}/{job}"

    def for_backlog(self) -> Settings:
        """Return a copy that processes the whole backlog in one batch, so no message is late."""
        return replace(self, trigger=None, intake=None, intake_bytes=None)


def load_settings(path: str | Path) -> Settings:
    """Load settings from a TOML file.

    Durations are strings such as ``"15 seconds"``, and ``false`` disables the trigger interval or
    an intake limit. ``$NAME`` in a string is expanded from the environment, which keeps passwords
    out of the file.
    """
    config = _expand_env_vars(tomllib.loads(Path(path).read_text()))
    parsers = {
        "sources": tuple,
        "symbols": _parse_symbol_lists,
        "trigger": lambda value: None if value is False else parse_span(value),
        "intake": lambda value: None if value is False else value,
        "intake_bytes": lambda value: None if value is False else value,
        "lateness": parse_span,
        "earliness": parse_span,
        "candles": lambda section: _parse_windows(**section),
        "detector": lambda section: _parse_detector(**section),
    }
    try:
        parsed = {
            name: parse(config[name])
            for name, parse in parsers.items()
            if name in config
        }
        return Settings(**{**config, **parsed})
    except TypeError as exc:
        raise ValueError(f"{path}: {exc}") from exc


def parse_span(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+) *(millisecond|second|minute|hour|day)s?", str(text))
    if match is None:
        raise ValueError(f'not a span such as "15 seconds": {text!r}')
    return timedelta(**{f"{match[2]}s": int(match[1])})


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return os.path.expandvars(value) if isinstance(value, str) else value


def _parse_symbol_lists(value: Any) -> dict[str, tuple[str, ...]]:
    """Parse either one symbol list for all venues or a TOML table of per-venue lists."""
    symbols_by_venue = (
        value if isinstance(value, dict) else dict.fromkeys(VENUES, value)
    )
    if not all(isinstance(symbols, list) for symbols in symbols_by_venue.values()):
        raise ValueError("symbols must be a list, or a table of lists by venue")
    return {venue: tuple(symbols) for venue, symbols in symbols_by_venue.items()}


def _parse_windows(length: str, slide: str | None = None) -> TimeWindows:
    return TimeWindows(parse_span(length), parse_span(slide or length))


def _parse_detector(
    windows: dict[str, str] | None = None, **kwargs: Any
) -> AnomalyDetector:
    return (
        AnomalyDetector(_parse_windows(**windows), **kwargs)
        if windows
        else AnomalyDetector(**kwargs)
    )
