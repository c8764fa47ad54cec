"""Call an unreliable service from the executors, with retries."""

import json
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Takes a request row and the 1-based attempt number. Returns a status code and a response body.
Provider = Callable[[Mapping[str, Any], int], tuple[int | None, str | None]]


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff: up to `max_tries` attempts, doubling a delay of `base_delay` seconds.

    `parallel_calls` limits the number of concurrent requests and defaults to one per core.
    """

    max_tries: int = 3
    base_delay: float = 1.0
    parallel_calls: int | None = None


def fetch_json(
    requests: DataFrame,
    key: str,
    provider: Provider,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch each request and return its `key`, number of `tries` and successful response `body`.

    An attempt succeeds if it returns status 200 and a JSON object. Any other outcome, including an
    exception, fails only that request; `body` is null if every attempt fails. Failed requests in a
    batch back off together, so delays do not accumulate per request.

    Spark may rerun a task, so `provider` must be idempotent, and the result should be materialized
    before it is reused.
    """
    max_tries = policy.max_tries
    base_delay = policy.base_delay

    # Nested functions are pickled by value, so executors do not need this package installed.
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def try_fetch(request: Mapping[str, Any], attempt: int) -> str | None:
        try:
            status, body = provider(request, attempt)
            if status == 200 and isinstance(
                json.loads(body, parse_constant=reject_constant), dict
            ):
                return body
        except Exception as error:
            logging.getLogger(__name__).debug(
                "try %d for %r: %r", attempt, request[key], error
            )
        return None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = dict(enumerate(batch.to_pylist()))
            tries, bodies = [0] * len(pending), [None] * len(pending)
            for attempt in range(1, max_tries + 1):
                if pending and attempt > 1:
                    time.sleep(base_delay * 2 ** (attempt - 2))
                for i, request in pending.items():
                    tries[i], bodies[i] = attempt, try_fetch(request, attempt)
                pending = {
                    i: request for i, request in pending.items() if bodies[i] is None
                }
            columns = [
                batch[key],
                pa.array(tries, pa.int64()),
                pa.array(bodies, pa.string()),
            ]
            yield pa.record_batch(columns, [key, "tries", "body"])

    schema = (
        StructType([requests.schema[key]]).add("tries", "long").add("body", "string")
    )
    n_partitions = (
        policy.parallel_calls or requests.sparkSession.sparkContext.defaultParallelism
    )
    return requests.repartition(n_partitions, key).mapInArrow(fetch_batches, schema)
