"""Batch geocoder clients for `platbook.jobs.geocode`. Each accepts requests as a pandas DataFrame."""

import csv
import io
from collections.abc import Callable
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlsplit
from uuid import uuid4

import pandas as pd

from platbook.operators.batch_calls import ServiceUnavailable

# Maps the service's match types to the confidence scores we store.
MATCH_CONFIDENCE = {"Exact": 1.0, "Non_Exact": 0.7}

# HTTP statuses that indicate an invalid payload. Any other failure is treated as a service error.
BATCH_REJECTED_STATUSES = {
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
}


class CensusGeocoder:
    """A client for services that implement the US Census Bureau's batch geocoding API."""

    def __init__(
        self,
        url: str,
        benchmark: str = "Public_AR_Current",
        timeout_seconds: float = 900,
        connect: Callable[..., HTTPConnection] | None = None,
    ):
        url_parts = urlsplit(url)
        connect = connect or (
            HTTPSConnection if url_parts.scheme == "https" else HTTPConnection
        )
        self._connection = connect(url_parts.netloc, timeout=timeout_seconds)
        self._path = url_parts._replace(scheme="", netloc="").geturl()
        self._benchmark = benchmark

    def send(self, requests: pd.DataFrame) -> pd.DataFrame:
        payload = io.StringIO()
        for row_id, row in enumerate(requests.itertuples()):
            street = " ".join(
                filter(None, (row.house_number, row.street_name, row.street_type))
            )
            csv.writer(payload).writerow(
                [row_id, street, row.city, row.state_code, row.zip_code]
            )

        results = {}
        for row_id, _, match_status, *match_fields in filter(
            None, csv.reader(io.StringIO(self._post(payload.getvalue())))
        ):
            results[int(row_id)] = (None, None, None)
            if match_status == "Match":
                match_type, _, coordinates, *_ = match_fields
                longitude, latitude = map(float, coordinates.split(","))
                results[int(row_id)] = (
                    latitude,
                    longitude,
                    MATCH_CONFIDENCE.get(match_type),
                )
        ordered_results = [results[row_id] for row_id in range(len(requests))]
        return pd.DataFrame(
            ordered_results,
            columns=["latitude", "longitude", "confidence"],
            dtype=float,
        )

    def close(self) -> None:
        self._connection.close()

    def _post(self, addresses_csv: str) -> str:
        boundary = uuid4().hex
        form = {
            'name="benchmark"': self._benchmark,
            'name="addressFile"; filename="addresses.csv"': addresses_csv,
        }
        body = "".join(
            f"--{boundary}\r\nContent-Disposition: form-data; {field}\r\n\r\n{value}\r\n"
            for field, value in form.items()
        )
        headers = {"Content-Type": f"multipart/form-data; boundary={boundary}"}
        try:
            self._connection.request(
                "POST", self._path, f"{body}--{boundary}--\r\n".encode(), headers
            )
            response = self._connection.getresponse()
            text = response.read().decode("utf-8", errors="replace")
        except (OSError, HTTPException) as exc:
            # Close the connection so that the next request reconnects.
            self._connection.close()
            if isinstance(exc, TimeoutError):
                raise
            raise ServiceUnavailable(str(exc)) from exc
        if response.status in BATCH_REJECTED_STATUSES:
            raise ValueError(f"The geocoder rejected the batch: {text}")
        if response.status != HTTPStatus.OK:
            raise ServiceUnavailable(
                f"The geocoder answered with status {response.status}"
            )
        return text


class DryRunGeocoder:
    """A stub geocoder for dry runs that returns dummy coordinates without calling a service.

    Like many real services, it rejects the entire batch if any house number is non-numeric.
    """

    def send(self, requests: pd.DataFrame) -> pd.DataFrame:
        house_numbers = requests["house_number"]
        if not (is_numeric := house_numbers.str.fullmatch("[0-9]{1,9}")).all():
            raise ValueError(
                f"Not a house number: '{house_numbers[~is_numeric].iloc[0]}'"
            )
        house_numbers = house_numbers.astype("int64")
        return pd.DataFrame(
            {
                "latitude": 41 + house_numbers % 1024 / 1024,
                "longitude": -38 - house_numbers % 512 / 512,
                "confidence": 0.0,
            }
        )

    def close(self) -> None:
        """No-op, as there is no connection to close."""
