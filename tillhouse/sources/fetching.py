"""HTTP page requests with retries. This part of extraction runs on the executors."""

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
# For this to work, the module must not import the rest of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_ERROR_STATUS = 400
# Maximum JSON nesting that Spark can parse downstream. Deeper bodies are treated as malformed everywhere.
MAX_NESTING_DEPTH = 998
ATTEMPT_SCHEMA = pa.schema(
    {
        "endpoint": "string",
        "page_no": "int64",
        "response_id": "int64",
        "status": "int32",
        "body": "string",
    }
)

_HEADERS = {"Accept": "application/json", "User-Agent": "tillhouse"}

FetchResponse = tuple[int | None, str | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff settings. Defaults to three attempts with a 10 s timeout and waits of 2 s and 4 s."""

    attempts: int = 3
    timeout_seconds: float = 10
    first_wait_seconds: int = 2

    def wait_after(self, attempt: int) -> int:
        return self.first_wait_seconds * 2 ** (attempt - 1)

    def total_wait(self, attempts_used: int) -> int:
        return sum(self.wait_after(attempt) for attempt in range(1, attempts_used))


def parse_page_elements(status: int | None, body: str | None) -> list | None:
    """Return the parsed body if the status is below 400 and the body is a well-formed JSON array, otherwise None."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    if status is None or status >= FIRST_ERROR_STATUS or body is None:
        return None
    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    return (
        parsed
        if isinstance(parsed, list) and _get_nesting_depth(parsed) <= MAX_NESTING_DEPTH
        else None
    )


def _get_nesting_depth(value: object) -> int:
    depth, level = 0, [value]
    while containers := [item for item in level if isinstance(item, list | dict)]:
        level = [
            child
            for item in containers
            for child in (item.values() if isinstance(item, dict) else item)
        ]
        depth += 1
    return depth


def http_get(url: str, timeout_seconds: float) -> FetchResponse:
    """Send one GET request and return `(status, body)`. Both are None after a timeout or connection error."""
    try:
        with urlopen(
            Request(url, headers=_HEADERS), timeout=timeout_seconds
        ) as response:
            return response.status or 200, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Fetcher:
    """Requests pages under a retry policy. Replace `get` to add authentication or use another transport."""

    policy: RetryPolicy = RetryPolicy()
    get: Callable[[str, float], FetchResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def attempts(self, url: str) -> Iterator[FetchResponse]:
        """Yield the response to each attempt for one page, until the first success or the retry limit."""
        for attempt in range(1, self.policy.attempts + 1):
            response = self.get(url, self.policy.timeout_seconds)
            yield response
            if (
                parse_page_elements(*response) is not None
                or attempt == self.policy.attempts
            ):
                return
            self.sleep(self.policy.wait_after(attempt))

    def fetch_all(
        self, url_pattern: str, page_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch every page in a partition, yielding one record batch of attempts per page."""
        for batch in page_batches:
            for page in batch.to_pylist():
                responses = enumerate(
                    self.attempts(url_pattern.format(**page)), start=1
                )
                rows = [
                    {**page, "response_id": n, "status": status, "body": body}
                    for n, (status, body) in responses
                ]
                yield pa.RecordBatch.from_pylist(rows, ATTEMPT_SCHEMA)
