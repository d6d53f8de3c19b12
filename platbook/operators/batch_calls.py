"""Send rows to an external service in batches from parallel tasks.

Spark may rerun a task, so a row can be sent more than once. Materialize the responses before reusing them.
"""

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platbook.schemas import TEXT, build_schema


class BatchClient(Protocol):
    def send(self, requests: pd.DataFrame) -> pd.DataFrame:
        """Return one response per request, in order. Raising fails the whole batch."""

    def close(self) -> None:
        """Release the connection."""


class ServiceUnavailable(ConnectionError):
    """The service is down or throttling."""


# Errors that may be transient and unrelated to the batch, so it is retried unchanged.
RETRYABLE_ERRORS = (ConnectionError, TimeoutError)

# When a batch keeps timing out, this many of its requests are sent individually as a service health check.
PROBES = 3


@dataclass(frozen=True)
class CallLimits:
    """Batching, rate limit and retry settings. `clients` concurrent tasks share `requests_per_second`."""

    batch_size: int = 5_000
    clients: int = 8
    requests_per_second: float | None = None
    attempts: int = 4
    first_retry_seconds: float = 1.0


class BatchCaller:
    """Sends one task's batches with rate limiting and retries, bisecting failed batches to isolate bad requests."""

    def __init__(
        self, client: BatchClient, response_schema: pa.Schema, limits: CallLimits
    ):
        self._client = client
        self._answer = response_schema
        self._limits = limits
        self._not_before = time.monotonic()
        self._answered: pa.Table | None = None

    def answers(self, requests: pa.Table) -> pa.Table:
        """Return a response or an `error` for each request. A persistent outage raises, as no request is at fault.

        A batch that keeps timing out while the service is up is assumed to contain a bad request, like a rejected one.
        """
        count = requests.num_rows
        try:
            return self._send_patiently(requests).append_column(
                "error", pa.nulls(count, pa.string())
            )
        except ConnectionError:
            raise
        except Exception as exc:
            if isinstance(exc, TimeoutError) and self._is_down(requests):
                raise
            if count == 1:
                null_response = pa.Table.from_pylist([{}], self._answer)
                return null_response.append_column(
                    "error", pa.array([f"{type(exc).__name__}: {exc}"])
                )
        return pa.concat_tables(
            [self.answers(requests[: count // 2]), self.answers(requests[count // 2 :])]
        )

    def _is_down(self, failed_batch: pa.Table) -> bool:
        """Check for an outage by resending a previously successful request or, without one, several from the batch."""
        if self._answered is None and failed_batch.num_rows <= PROBES:
            return False
        step = failed_batch.num_rows // PROBES
        probes = [failed_batch.slice(i * step, 1) for i in range(PROBES)]
        for probe in probes if self._answered is None else [self._answered]:
            try:
                self._send(probe)
            except Exception as exc:
                if isinstance(exc, RETRYABLE_ERRORS):
                    continue
            return False
        return True

    def _send_patiently(self, requests: pa.Table) -> pa.Table:
        for retry in range(self._limits.attempts - 1):
            try:
                return self._send(requests)
            except RETRYABLE_ERRORS:
                time.sleep(self._limits.first_retry_seconds * 2**retry)
        return self._send(requests)

    def _send(self, requests: pa.Table) -> pa.Table:
        if rate := self._limits.requests_per_second:
            time.sleep(max(0.0, self._not_before - time.monotonic()))
            self._not_before = (
                time.monotonic() + requests.num_rows * self._limits.clients / rate
            )
        responses = self._client.send(requests.to_pandas())
        if len(responses) != requests.num_rows:
            raise ValueError(
                f"{len(responses)} answers to {requests.num_rows} requests"
            )
        self._answered = requests[:1]
        return pa.table(
            [pa.array(responses[field.name], field.type) for field in self._answer],
            schema=self._answer,
        )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of exactly `size` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while rows.num_rows >= size:
            yield rows[:size]
            rows = rows[size:]
        buffered = rows.to_batches() if rows.num_rows else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def call_in_batches(
    rows: DataFrame,
    request: StructType,
    response: StructType,
    client_factory: Callable[[], BatchClient],
    limits: CallLimits,
) -> DataFrame:
    """Send each row's `request` columns to a service, and add the `response` columns and `error`.

    Each task lazily opens one client on its first batch and closes it at the end.
    """
    response_schema = to_arrow_schema(response)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            caller = None
            for batch in _rebatch(batches, limits.batch_size):
                caller = caller or BatchCaller(
                    stack.enter_context(closing(client_factory())),
                    response_schema,
                    limits,
                )
                responses = caller.answers(batch.select(request.names))
                result = pa.table(
                    batch.columns + responses.columns,
                    batch.column_names + responses.column_names,
                )
                yield from result.combine_chunks().to_batches()

    return rows.repartition(limits.clients, *request.names).mapInArrow(
        process_partition, build_schema(rows.schema, response, error=TEXT)
    )
