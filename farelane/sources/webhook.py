"""Post JSON payloads to a chat webhook from the executors.

Executor-side functions are nested so that Spark serializes them by value and the executors don't
need this package installed.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame

from farelane.schemas import TEXT, WHOLE, build_schema

Poster = Callable[[str], None]

# SENT and REJECTED are terminal; FAILED and SKIPPED are retried.
SENT = "sent"
REJECTED = "rejected"
FAILED = "failed"
SKIPPED = "skipped"
POST_RESULT_SCHEMA = build_schema(status=TEXT, attempts=WHOLE, error=TEXT)

MAX_WAIT_SECONDS = 600.0


def http_poster(url: str, timeout_seconds: float = 10.0) -> Poster:
    """Return a function that posts one payload to `url` and raises on failure."""
    # The URL is a secret, so it must not leak into the delivery log through an error message.
    if urlsplit(url).scheme not in ("http", "https") or url.split() != [url]:
        raise ValueError("The webhook's address must be an http or https URL.")

    def post(payload: str) -> None:
        headers = {"Content-Type": "application/json", "User-Agent": "farelane"}
        request = urllib.request.Request(url, payload.encode(), headers, method="POST")
        urllib.request.urlopen(request, timeout=timeout_seconds).close()

    return post


def post_all(
    messages: DataFrame,
    post: Poster,
    senders: int = 8,
    max_attempts: int = 3,
    backoff_seconds: float = 0.5,
    max_failures_in_a_row: int = 10,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Post each row's `payload` and add the `POST_RESULT_SCHEMA` columns. Failures never raise.

    At most `senders` requests run concurrently, and each sender posts in `order_by` order. A 429 is
    retried after its Retry-After delay. Any other 4xx permanently rejects that message.

    Each sender has a circuit breaker: after `max_failures_in_a_row` consecutive messages fail with
    a connection error or 5xx, it marks its remaining rows as skipped instead of attempting them.

    Write the result exactly once: every re-evaluation or task retry sends the requests again.
    """

    def parse_retry_after(response: HTTPError) -> float:
        """Return the Retry-After delay in seconds. The header holds seconds or an HTTP date."""
        retry_after = (response.headers or {}).get("Retry-After", "")
        with suppress(ValueError):
            return float(retry_after)
        with suppress(ValueError):
            return parsedate_to_datetime(retry_after).timestamp() - time.time()
        return 0.0

    def post_with_retries(payload: str) -> tuple[str, int, str | None, bool]:
        """The outcome, and whether it suggests that the channel is down."""
        for attempt in range(1, max_attempts + 1):
            delay = backoff_seconds * 2 ** (attempt - 1)
            try:
                post(payload)
                return SENT, attempt, None, False
            except HTTPError as exc:
                error, is_outage = f"HTTPError: {exc}", exc.code >= 500
                if 400 <= exc.code < 500 and exc.code != HTTPStatus.TOO_MANY_REQUESTS:
                    return REJECTED, attempt, error, False
                delay = max(delay, min(parse_retry_after(exc), MAX_WAIT_SECONDS))
            except Exception as request_exc:
                error = f"{type(request_exc).__name__}: {request_exc}"
                is_outage = isinstance(request_exc, OSError)
            if attempt < max_attempts:
                time.sleep(delay)
        return FAILED, max_attempts, error, is_outage

    def post_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        consecutive_failures = 0
        skipped_result = (SKIPPED, 0, "The channel is down.", True)
        for batch in filter(len, batches):
            results = []
            for payload in batch["payload"]:
                circuit_open = consecutive_failures >= max_failures_in_a_row
                *result, is_outage = (
                    skipped_result if circuit_open else post_with_retries(payload)
                )
                consecutive_failures = consecutive_failures + 1 if is_outage else 0
                results.append(result)
            statuses, attempts, errors = zip(*results)
            yield batch.assign(status=statuses, attempts=attempts, error=errors)

    partitioned_df = messages.repartition(senders)
    sorted_df = (
        partitioned_df.sortWithinPartitions(*order_by) if order_by else partitioned_df
    )
    return sorted_df.mapInPandas(
        post_partition, build_schema(messages.schema, POST_RESULT_SCHEMA)
    )
