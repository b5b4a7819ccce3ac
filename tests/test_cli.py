"""End-to-end CLI tests, from replaying recorded trades to serving candles."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import append_parquet_file, make_trade
from wickline.cli import main
from wickline.plans.catalog import JOBS
from wickline.schemas import VENUE_MESSAGE
from wickline.sources.tables import table_path

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def settings(tmp_path) -> str:
    path = tmp_path / "settings.toml"
    path.write_text(f'output = "{tmp_path / "out"}"\nsources = ["kraken"]')
    return str(path)


@pytest.fixture
def saved(tmp_path_factory):
    def run_and_read_output(*args: str) -> list[dict]:
        output_path = tmp_path_factory.mktemp(args[0]) / "result"
        assert main([*args, "--save", str(output_path)]) == 0
        return pq.read_table(output_path).to_pylist()

    return run_and_read_output


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_prints_or_saves_job_output(edge_dir, capsys, saved):
    assert main(["run", "anomaly_count_24h", edge_dir]) == 0
    assert "red" in capsys.readouterr().out
    assert len(saved("run", "latest_candles", edge_dir)) == 5


def test_pipeline_runs_from_replay_to_serving(settings, tmp_path, saved):
    trades = [
        *(make_trade(n, n, price=10.0 + n % 2) for n in range(20)),
        make_trade(99, 61, price=900.0),
    ]
    (tmp_path / "day.jsonl").write_text("\n".join(map(json.dumps, trades)))
    assert (
        main(["replay", settings, str(tmp_path / "*.jsonl"), "--symbols", "btc/usd"])
        == 0
    )
    assert main(["stream", settings, "raw_trades", "--drain"]) == 0
    assert main(["status", settings]) == 1
    assert [
        row["rows_after"] for row in saved("compact", settings, f"{tmp_path}/copy")
    ] == [21]

    assert main(["backfill", settings, "--between", "2025-03-10", "2025-03-11"]) == 0
    assert main(["status", settings]) == 0
    assert [row["trade_count"] for row in saved("candles", settings, "btc-usd")] == [
        20,
        1,
    ]
    assert [row["close"] for row in saved("summary", settings)] == [900]
    assert [row["value"] for row in saved("anomalies", settings)] == [900]
    assert saved("anomalies", settings, "--since", "2025-03-10T00:01") == []


def test_producer_publishes_only_configured_sources(settings, edge_dir, tmp_path):
    assert (
        main(["produce", settings, table_path(edge_dir, "venue_messages"), "--drain"])
        == 0
    )
    values = pq.read_table(tmp_path / "out/topic")["msg_value"].to_pylist()
    assert {json.loads(value)["exchange"] for value in values} == {"kraken"}


def test_producer_filters_symbols_only_for_venues_with_allowlist(tmp_path):
    event = {"e": "aggTrade", "a": 1, "p": "1", "q": "1", "T": 0}
    payloads = [json.dumps({**event, "s": symbol}) for symbol in ("BTCUSD", "ETHUSD")]
    venue_messages = (
        {"message_id": 1, "venue": "binance", "raw": payload} for payload in payloads
    )
    append_parquet_file(tmp_path / "landing", venue_messages, VENUE_MESSAGE)
    cases = {
        '["btc/usd"]': ["BTC-USD"],
        '{ kraken = ["BTC-USD"] }': ["BTC-USD", "ETH-USD"],
    }
    for index, (symbols, expected_keys) in enumerate(cases.items()):
        settings_path = tmp_path / f"{index}.toml"
        settings_path.write_text(f'output = "{tmp_path}/{index}"\nsymbols = {symbols}')
        assert (
            main(["produce", str(settings_path), f"{tmp_path}/landing", "--drain"]) == 0
        )
        topic = pq.read_table(f"{tmp_path}/{index}/topic")
        assert sorted(topic["msg_key"].to_pylist()) == expected_keys


def test_lake_reports_table_metrics_from_delta_log(tmp_path, saved):
    def make_add_action(path: str, num_records: int, modified_ms: int) -> dict:
        stats = json.dumps({"numRecords": num_records})
        return {
            "add": {
                "path": path,
                "size": 1,
                "modificationTime": modified_ms,
                "stats": stats,
            }
        }

    log_dir = tmp_path / "table/_delta_log"
    log_dir.mkdir(parents=True)
    commits = [
        [make_add_action("a", 30, 1000)],
        [{"remove": {"path": "a"}}, make_add_action("b", 50, 5000)],
    ]
    for version, actions in enumerate(commits):
        (log_dir / f"{version:020d}.json").write_text(
            "\n".join(map(json.dumps, actions))
        )
    (row,) = saved("lake", str(log_dir.parent))
    assert (row["total_records"], row["records_per_sec"], row["live_records"]) == (
        80,
        20,
        50,
    )


def test_usage_errors_exit_without_traceback(settings, capsys):
    for args in (["stream", settings, "candels"], ["status", f"{settings}.absent"]):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == 2
    assert "candels" in capsys.readouterr().err
