"""Tests for the live API source, using stubbed transports. The API key and URL are fake."""

import io
import json
from urllib.error import HTTPError

import pytest

from crosscurrent.operators.requests import (
    all_requests,
    search_requests,
    resolve_outcomes,
)
from crosscurrent.sources import api
from tests.support import rows, table

# Fake test values.
API_KEY = "made-up-key"
BASE_URL = "https://statistics.invalid/"


@pytest.mark.parametrize("key", [None, "", "  ", "two\nlines"])
def test_live_api_requires_valid_key(key):
    with pytest.raises(ValueError, match="API key"):
        api.LiveApi(BASE_URL, key)


def test_requests_use_expected_endpoint_api_key_and_timeout(spark):
    def transport(url, headers, timeout):
        return 200, json.dumps([url, headers["Authorization"] == API_KEY, timeout])

    series = table(spark, "series_list", [("obs", "S1", "2014-01-01", None)])
    requests = all_requests(
        series, table(spark, "search_keywords", [("search", "ก &")])
    )
    responses = api.LiveApi(BASE_URL, API_KEY, 2, transport)(requests)
    assert [json.loads(body) for _, body in rows(responses, "dataset", "body")] == [
        [
            f"{BASE_URL}observations/?series_code=S1&start_period=2014-01-01&sort_by=asc",
            True,
            30,
        ],
        [f"{BASE_URL}search-series/?keyword=%E0%B8%81+%26", True, 30],
        [f"{BASE_URL}categorylist/category_list/", True, 30],
    ]


def test_retry_policy_sends_each_attempt_once(spark, tmp_path):
    stub_responses = {
        "fine": [(200, "{}")],
        "flaky": [None, (503, "{}"), (200, "[]")],
        "refused": [(401, f'"bad key {API_KEY}"')] * 3,
        "html": [(200, f"<p>{API_KEY}</p>" + "x" * 600)],
    }

    def transport(url, headers, timeout):
        response = stub_responses[url.rpartition("=")[2]].pop(0)
        log_event("sent")
        if response is None:
            raise TimeoutError
        return response

    def log_event(event):
        with open(tmp_path / "events", "a") as event_log:
            print(event, file=event_log)

    source = api.LiveApi(BASE_URL, API_KEY, 1, transport, sleep=log_event)
    requests = search_requests(
        table(spark, "search_keywords", [(name, name) for name in stub_responses])
    )
    responses = source(requests)
    assert rows(
        resolve_outcomes(requests, responses),
        "dataset",
        "outcome",
        "attempts",
        "status",
        "excerpt",
    ) == [
        ("fine", "ok", 1, 200, None),
        ("flaky", "ok", 3, 200, None),
        ("html", "not_json", 1, 200, "<p>[key]</p>" + "x" * 488),
        ("refused", "exhausted", 3, 401, None),
    ]
    assert API_KEY not in f"{responses.collect()} {source}"
    events = " ".join((tmp_path / "events").read_text().split())
    assert (events.count("sent"), events.count("sent 2 sent 4 sent")) == (8, 2)


def test_http_error_is_returned_and_api_key_is_not_forwarded_on_redirect(monkeypatch):
    def failing_urlopen(request, timeout):
        assert (request.headers, request.unredirected_hdrs, timeout) == (
            {},
            {"Authorization": API_KEY},
            30,
        )
        raise HTTPError(request.full_url, 503, "busy", {}, io.BytesIO("ก".encode()))

    monkeypatch.setattr(api, "urlopen", failing_urlopen)
    assert api.http_get(BASE_URL, {"Authorization": API_KEY}, 30) == (503, "ก")
