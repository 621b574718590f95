"""Sources of replies from the statistics API.

A source turns a table of requests (``dataset``, ``path``, ``params``) into a log with one row per
attempt, shaped like the input table ``api_replies``. All later steps work on that log, so a
recorded run and a live one go through the same code.
"""

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

from crosscurrent.schema import SCHEMAS
from crosscurrent.sources.scratch import checkpoint

# The API's endpoints and the most elements that one response holds.
CATALOG_PATH = "/categorylist/category_list/"
OBSERVATIONS_PATH = "/observations/"
SEARCH_PATH = "/search-series/"
RECORD_CAP = 120
SEARCH_CAP = 100

# The retry policy. No answer or an error status is tried again; any other reply is final.
MAX_ATTEMPTS = 3
ERROR_STATUSES = range(400, 600)
TIMEOUT_SECONDS = 30
MIN_BACKOFF_SECONDS = 2
MAX_BACKOFF_SECONDS = 30

# The start of a key at the end of a cut-off reply is removed from this length on.
_MIN_KEY_PART_LENGTH = 4

ReplySource = Callable[[DataFrame], DataFrame]
Transport = Callable[[str, dict[str, str], float], tuple[int, str]]


def recorded(replies: DataFrame) -> ReplySource:
    """A source that answers from the log of an earlier run and sends nothing."""
    return lambda requests: replies


def http_get(url: str, headers: dict[str, str], timeout: float) -> tuple[int, str]:
    """The status and body of one GET. The headers hold the key, so they don't follow a redirect."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as refusal:
        response = refusal
    with response:
        return response.status, response.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class LiveApi:
    """A source that calls the API from ``concurrency`` tasks, each with one request open at a time.

    The key goes into request headers only: never into a column, a file or a message.
    """

    base_url: str
    key: str | None = field(repr=False)
    concurrency: int = 4
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if not (
            self.key
            and self.key.strip()
            and self.key.isascii()
            and self.key.isprintable()
        ):
            raise ValueError(
                "a live run needs an API key of printable ASCII characters"
            )

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Send the requests now and store the log, so that reading it never calls the API again."""

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dataset, path, params in batch.itertuples(index=False):
                    yield pd.DataFrame(
                        {"dataset": dataset, **reply}
                        for reply in self._attempts(path, params)
                    )

        shared = requests.select("dataset", "path", "params").repartition(
            self.concurrency, "dataset"
        )
        return checkpoint(shared.mapInPandas(send, SCHEMAS["api_replies"]))

    def _attempts(self, path: str, params: dict[str, str | None]) -> Iterator[dict]:
        query = urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        url = self.base_url.rstrip("/") + path + (query and f"?{query}")
        headers = {"Authorization": self.key, "Accept": "application/json"}
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                self.sleep(
                    min(MIN_BACKOFF_SECONDS * 2 ** (attempt - 2), MAX_BACKOFF_SECONDS)
                )
            started = time.monotonic()
            try:
                status, body = self.transport(url, headers, TIMEOUT_SECONDS)
            except (OSError, HTTPException):
                status, body = None, None
            final = status is not None and status not in ERROR_STATUSES
            yield {
                "attempt": attempt,
                "replied_at": datetime.now(timezone.utc).replace(tzinfo=None),
                "status": status,
                "elapsed_ms": int(1000 * (time.monotonic() - started)),
                "body": body and self._without_key(body),
            }
            if final:
                return

    def _without_key(self, body: str) -> str:
        """Any reply may quote the request's headers: as they are, escaped for JSON or a URL, or cut off."""
        spellings = (
            rf"(?:\\?{re.escape(letter)}|(?i:(?:%|\\u00){ord(letter):02x}))"
            for letter in self.key
        )
        body = re.sub("".join(spellings), "[key]", body)
        for length in range(len(self.key), _MIN_KEY_PART_LENGTH - 1, -1):
            if body.endswith(self.key[:length]):
                return f"{body[:-length]}[key]"
        return body
