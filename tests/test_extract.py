"""Tests for API extraction. All responses, including truncated and malformed ones, are synthetic."""

import json
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tests.support import assert_same_rows, create_df, run_reference_sql
from tillhouse.sources import queries
from tillhouse.sources.api import LiveApi, RecordedApi, build_page_requests
from tillhouse.sources.extract import (
    extract,
    build_page_report,
    explode_responses_with_json,
)
from tillhouse.sources.fetching import Fetcher, RetryPolicy

# The (status, body) response to each successive attempt, keyed by page number.
MOCK_RESPONSES = {
    1: [(200, '[{"id": 1}, null]'), (200, "[9]")],
    2: [(None, None), (200, '[{"id": 2'), (200, '[{"id": 2}]')],
    3: [(503, "[3]"), (200, '{"error": "busy"}'), (429, None), (200, "[4]")],
    4: [(404, None), (200, "[]")],
    5: [(304, '["deleted"]')],
}
EXPECTED_REPORT = [
    (1, 1, "ok", 200, 0, 2),
    (2, 3, "retried", 200, 6, 1),
    (3, 3, "failed", 429, 6, 0),
    (4, 2, "retried", 200, 2, 0),
    (5, 1, "ok", 304, 0, 1),
]


def make_mock_fetcher(sleep=lambda _: None) -> Fetcher:
    remaining = {
        str(page): list(responses) for page, responses in MOCK_RESPONSES.items()
    }
    return Fetcher(get=lambda url, timeout: remaining[url].pop(0), sleep=sleep)


def make_recorded_api(spark) -> RecordedApi:
    rows = [
        {
            "response_id": 10 * attempt + page,
            "endpoint": "/users",
            "page_no": page,
            "status": status,
            "body": body,
        }
        for page, responses in MOCK_RESPONSES.items()
        for attempt, (status, body) in enumerate(responses)
    ]
    return RecordedApi(create_df(spark, "api_responses", rows[::-1] * 2))


@pytest.mark.parametrize(
    ("page", "attempts", "waits"),
    [(1, 1, []), (4, 2, [2]), (2, 3, [2, 4]), (3, 3, [2, 4])],
)
def test_retries_use_exponential_backoff(page, attempts, waits):
    sleep_durations = []
    assert (
        len(list(make_mock_fetcher(sleep_durations.append).attempts(str(page))))
        == attempts
    )
    assert sleep_durations == waits


@pytest.mark.parametrize("live", [True, False])
def test_live_and_recorded_apis_return_same_results(spark, like_a_cluster, live):
    api = (
        LiveApi("{page_no}", make_mock_fetcher()) if live else make_recorded_api(spark)
    )
    extraction = extract(api, build_page_requests(spark, {"/users": 5}))
    assert_same_rows(extraction.pages.drop("endpoint", "response_id"), EXPECTED_REPORT)
    records_df = extraction.elements("/users").selectExpr("pos", "to_json(element)")
    assert_same_rows(
        records_df, enumerate(['{"id":1}', "null", '{"id":2}', '"deleted"'])
    )


def test_only_requested_pages_are_replayed(spark):
    assert (
        extract(
            make_recorded_api(spark), build_page_requests(spark, {"/users": 2})
        ).pages.count()
        == 2
    )


def test_higher_retry_limit_allows_fourth_attempt(spark):
    page = (
        build_page_report(make_recorded_api(spark).responses, RetryPolicy(attempts=4))
        .filter("page_no = 3")
        .first()
    )
    assert (page.outcome, page.wait_seconds, page.records) == ("retried", 14, 1)


def test_live_api_reads_file_urls(spark, tmp_path):
    (tmp_path / "users-1.json").write_text('[{"id": "é"}]', encoding="utf-8")
    api = LiveApi(
        tmp_path.as_uri() + "{endpoint}-{page_no}.json",
        Fetcher(RetryPolicy(first_wait_seconds=0)),
    )
    pages_df = extract(api, build_page_requests(spark, {"/users": 2})).pages
    assert_same_rows(
        pages_df.select("page_no", "outcome", "last_status"),
        [(1, "ok", 200), (2, "failed", None)],
    )


def test_fetcher_unpickles_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(Fetcher().fetch_all),
        check=True,
    )


def test_stored_records_preserve_json_types(spark):
    elements = [
        {"id": 7.0, "note": None},
        [1.0],
        "7",
        '{"a": 1}',
        7,
        9.0,
        1e30,
        True,
        None,
        "null",
    ]
    responses_df = create_df(
        spark, "api_responses", [{"status": 200, "body": json.dumps(elements)}]
    )
    records = (
        explode_responses_with_json(responses_df)
        .orderBy("item_index")
        .select("record")
        .collect()
    )
    assert [repr(json.loads(row.record)) for row in records] == list(
        map(repr, elements)
    )


def test_extracted_records_match_reference_sql(spark, any_dir):
    def normalize_row(row):
        return *row[:4], json.dumps(json.loads(row[-1]), sort_keys=True)

    extracted_rows = queries.extract_endpoint_records(spark, any_dir).collect()
    _, expected = run_reference_sql("extracted_elements", any_dir)
    assert_same_rows(map(normalize_row, extracted_rows), map(normalize_row, expected))
    for row in extracted_rows:
        element = json.loads(row.record)
        raw_id = element.get("id") if isinstance(element, dict) else None
        assert row.record_id == (raw_id if type(raw_id) is int else None)


def test_saved_responses_are_ordered_by_page_number(spark, tmp_path):
    (tmp_path / "carts").mkdir()
    for page, body in {10: "[3]", 9: "[1,\n2]", 11: "[4"}.items():
        (tmp_path / "carts" / f"{page}.json").write_text(body)
    api = RecordedApi.from_files(spark, str(tmp_path))
    records_df = extract(api, api.pages).elements("/carts")
    assert_same_rows(
        records_df.selectExpr("pos", "int(element)"), [(0, 1), (1, 2), (2, 3)]
    )
