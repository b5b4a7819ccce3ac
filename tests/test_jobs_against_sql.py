"""Check jobs that have a plain SQL equivalent against their reference queries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wickline.plans.catalog import JOBS
from wickline.plans.statements import load_statement


@pytest.fixture(scope="module")
def results(request, folder):
    """Run the selected jobs concurrently, since one job leaves most cores idle on small tables."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [item.callspec.params for item in selected_tests]
    job_names = [case["name"] for case in cases if case["folder"] == folder.kind]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(folder.run, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def test_duplicate_trades_match_sql_above_broadcast_threshold(
    spark, edge_dir, monkeypatch
):
    monkeypatch.setattr("wickline.reports.trades.BROADCAST_HASHES", 0)
    actual = JOBS["duplicate_trades"](spark, edge_dir).toArrow()
    assert_matches_sql(actual, edge_dir, load_statement("duplicate_trades"))
