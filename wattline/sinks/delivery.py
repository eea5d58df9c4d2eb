"""Deliver alerts to the alert endpoint, one HTTP GET per alert.

Delivery runs as a Spark job over stored alert requests: each task sends the
requests of its partition and passes their URLs on, and the job writes those
URLs to a delivery journal.  A task that fails is retried and sends its
requests again, so delivery is at least once; the endpoint's response is
ignored.  The sender is a parameter: a picklable callable taking the URL.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


class HttpGetSender:
    """Send a GET request and ignore the response body and status.

    Connection failures raise, so the Spark task is retried.
    """

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def __call__(self, url: str) -> None:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                resp.read()
        except urllib.error.HTTPError:
            pass  # the endpoint answered; its status does not matter


def deliver(requests: DataFrame, sender: Callable[[str], object] | None) -> DataFrame:
    """Rows of ``url`` sent by ``sender`` (a dry run records without sending).

    Lazy: the requests are sent when the returned DataFrame is written or
    otherwise computed, once per computation.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if sender is not None:
                for url in batch["url"]:
                    if url is not None:
                        sender(url)
            yield batch[["url"]]

    return requests.select("url").mapInPandas(send, "url string")
