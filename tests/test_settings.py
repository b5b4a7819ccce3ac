"""Tests for settings loading, fail-fast validation and shared storage of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from wickline import storage
from wickline.functions.times import MINUTE, SECOND
from wickline.operators.anomalies import AnomalyDetector
from wickline.operators.windows import TimeWindows
from wickline.settings import Settings, load_settings


def load_settings_from_text(tmp_path: Path, text: str) -> Settings:
    path = tmp_path / "settings.toml"
    path.write_text(f'output = "/out"\n{text}')
    return load_settings(path)


def test_example_file_matches_defaults():
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    assert load_settings(example_path) == Settings("/data/market")


def test_settings_file_overrides_defaults(tmp_path):
    text = """
        trigger = false
        intake = false
        intake_bytes = false
        lateness = "2 minutes"
        candles = { length = "30 seconds" }
        detector = { threshold = 4.5 }
    """
    overrides = {
        "candles": TimeWindows(30 * SECOND, 30 * SECOND),
        "detector": AnomalyDetector(threshold=4.5),
    }
    expected = Settings("/out", lateness=2 * MINUTE, **overrides).for_backlog()
    assert load_settings_from_text(tmp_path, text) == expected


def test_password_is_read_from_environment_and_hidden_from_repr(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("DATABASE_PASSWORD", "made-up")
    settings = load_settings_from_text(
        tmp_path, 'jdbc_url = "jdbc:x://db?password=$DATABASE_PASSWORD"'
    )
    assert settings.jdbc_url.endswith("=made-up") and "made-up" not in repr(settings)
    settings = load_settings_from_text(
        tmp_path, 'jdbc_properties = { password = "$DATABASE_PASSWORD" }'
    )
    assert settings.jdbc_properties == {
        "password": "made-up"
    } and "made-up" not in repr(settings)


@pytest.mark.parametrize(
    "mistake",
    [
        'sources = ["coinbase", "Kraken"]',
        "sources = []",
        "intake = 0",
        "intake_bytes = 0",
        "state_partitions = 0",
        'symbols = "BTC-USD"',
        'symbols = { Kraken = ["BTC-USD"] }',
        "topic_partitions = 0",
        'lateness = "soon"',
        'lake_format = "csv"',
        'candles = { length = "1 minute", slide = "2 minutes" }',
        "detector = { min_trades = 1 }",
        "detector = { treshold = 2 }",
        "intakes = 10",
    ],
)
def test_rejects_invalid_settings(tmp_path, mistake):
    with pytest.raises(ValueError):
        load_settings_from_text(tmp_path, mistake)


def test_runs_and_checkpoints_use_session_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = storage.checkpoint_to_shared_dir(spark.range(3))
    assert (
        set(shared_dir.glob("*/rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )
    assert Path(storage.new_run_dir(spark)).parent == shared_dir


def test_cluster_without_shared_dir_raises_instead_of_using_local_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)
