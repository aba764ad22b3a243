"""Fetch a table of API endpoints on the executors.

Endpoints are rows, so many fetches run in parallel across tasks (``repartition`` spreads
them). The transport is a plain function ``(base_url, endpoint) -> (status_code, body)``
supplied by the caller, which keeps credentials and HTTP clients out of the library and makes
the fetch testable without a network. Fetched responses should be written out before they are
used: Spark may recompute a partition, and a second call to a live API can return other data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from riskloom.sources.schemas import API_RESPONSES

Transport = Callable[[str, str], tuple[int, str | None]]


def fetch_endpoints(endpoints: DataFrame, base_url: str, transport: Transport,
                    partitions: int | None = None) -> DataFrame:
    """``endpoints`` has ``response_id`` and ``endpoint``; returns rows shaped like api_responses."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for rid, ep in zip(batch["response_id"], batch["endpoint"]):
                try:
                    status, body = transport(base_url, ep)
                except Exception as exc:  # a failed call is recorded, not raised
                    status, body = 599, f'{{"error": "{type(exc).__name__}"}}'
                out.append((int(rid), ep, int(status), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body))
            yield pd.DataFrame(out, columns=API_RESPONSES.fieldNames())

    src = endpoints.select("response_id", "endpoint")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(fetch, API_RESPONSES)
