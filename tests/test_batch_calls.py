from types import SimpleNamespace
from uuid import uuid4

import pandas as pd
import pyarrow as pa
import pytest

from platbook.operators import batch_calls
from platbook.operators.batch_calls import (
    BatchCaller,
    CallLimits,
    ServiceUnavailable,
    call_in_batches,
)
from platbook.schemas import REQUEST_FIELDS, LONG, build_schema
from platbook.sources.geocoders import CensusGeocoder
from tests.support import collect_sorted_rows

RESPONSE_SCHEMA = pa.schema({"double": pa.int64()})


@pytest.fixture
def clock(monkeypatch):
    """Install a fake clock that advances only when `sleep` is called."""
    fake_clock = SimpleNamespace(now=0.0)
    fake_clock.monotonic = lambda: fake_clock.now
    fake_clock.sleep = lambda seconds: setattr(
        fake_clock, "now", fake_clock.now + seconds
    )
    monkeypatch.setattr(batch_calls, "time", fake_clock)
    return fake_clock


class FlakyService:
    def __init__(self, outages=0):
        self.outages = outages

    def send(self, requests):
        self.outages -= 1
        if self.outages >= 0:
            raise ServiceUnavailable
        return pd.DataFrame({"double": requests["id"] * 2})


def test_limits_batch_size_isolates_bad_rows_and_closes_clients(
    cramped_spark, tmp_path
):
    class DoublingClient:
        def __init__(self):
            self.sizes = []

        def send(self, requests):
            self.sizes.append(len(requests))
            if (requests["id"] % 50 == 7).any():
                raise ValueError("unlucky")
            return pd.DataFrame({"double": requests["id"] * 2})

        def close(self):
            (tmp_path / uuid4().hex).write_text(str(max(self.sizes)))

    limits = CallLimits(batch_size=30, clients=2)
    responses = call_in_batches(
        cramped_spark.range(200),
        build_schema(id=LONG),
        build_schema(double=LONG),
        DoublingClient,
        limits,
    )
    expected = [
        (n, None, "ValueError: unlucky") if n % 50 == 7 else (n, 2 * n, None)
        for n in range(200)
    ]
    assert collect_sorted_rows(responses) == expected
    assert [path.read_text() for path in tmp_path.iterdir()] == ["30", "30"]


def test_clients_share_the_rate_limit(clock):
    caller = BatchCaller(
        FlakyService(), RESPONSE_SCHEMA, CallLimits(clients=4, requests_per_second=20)
    )
    for _ in range(3):
        caller.answers(pa.table({"id": range(10)}))
    assert clock.now == 4


def test_retries_with_exponential_backoff_up_to_retry_limit(clock):
    requests = pa.table({"id": [1]})
    assert BatchCaller(FlakyService(3), RESPONSE_SCHEMA, CallLimits()).answers(
        requests
    ).to_pylist() == [{"double": 2, "error": None}]
    assert clock.now == 1 + 2 + 4
    with pytest.raises(ServiceUnavailable):
        BatchCaller(FlakyService(4), RESPONSE_SCHEMA, CallLimits()).answers(requests)


class TimeoutService:
    def __init__(self, ids):
        self.ids = ids

    def send(self, requests):
        if requests["id"].isin(self.ids).any():
            raise TimeoutError("no answer")
        return pd.DataFrame({"double": requests["id"] * 2})


@pytest.mark.parametrize("count, hanging", [(200, 0), (200, 77), (1, 0)])
def test_request_timeout_does_not_fail_other_requests(clock, count, hanging):
    responses = BatchCaller(
        TimeoutService([hanging]), RESPONSE_SCHEMA, CallLimits()
    ).answers(pa.table({"id": range(count)}))
    assert responses["double"].to_pylist() == [
        None if n == hanging else 2 * n for n in range(count)
    ]


def test_raises_when_all_requests_time_out(clock):
    with pytest.raises(TimeoutError):
        BatchCaller(TimeoutService(range(200)), RESPONSE_SCHEMA, CallLimits()).answers(
            pa.table({"id": range(200)})
        )


class FakeHttpConnection:
    """Stub HTTP connection. The addresses and responses used with it are synthetic."""

    def __init__(self, status, text=""):
        self.response = SimpleNamespace(status=status, read=text.encode)

    def request(self, method, path, body, headers):
        self.sent = path, body.decode()

    def getresponse(self):
        return self.response


def send_census_request(connection):
    addresses = [[number, "E OAK", "", "TOWN, THE", "QV", "01013"] for number in "12"]
    requests = pd.DataFrame(addresses, columns=REQUEST_FIELDS)
    return CensusGeocoder(
        "https://geocoder.invalid/batch?x=1", connect=lambda host, timeout: connection
    ).send(requests)


def test_census_responses_are_returned_in_request_order():
    match = '"1","2 E OAK","Match","Exact","2 E OAK ST","-38.5,41.25","9","L"\n'
    connection = FakeHttpConnection(200, match + '"0","1 E OAK","No_Match"\n')
    responses = send_census_request(connection)
    assert responses.iloc[0].isna().all() and list(responses.iloc[1]) == [
        41.25,
        -38.5,
        1.0,
    ]
    assert (
        connection.sent[0] == "/batch?x=1"
        and '1,2 E OAK,"TOWN, THE",QV,01013' in connection.sent[1]
    )


@pytest.mark.parametrize(
    "status, failure",
    [(429, ServiceUnavailable), (503, ServiceUnavailable), (400, ValueError)],
)
def test_census_http_errors_raise_expected_exceptions(status, failure):
    with pytest.raises(failure):
        send_census_request(FakeHttpConnection(status))
