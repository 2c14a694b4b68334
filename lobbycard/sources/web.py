"""Catalogue service clients that map a DataFrame of URLs to a DataFrame of responses."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urljoin
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from lobbycard.model import RESPONSE_SCHEMA

# Maximum number of responses a task buffers in memory before yielding them to Spark.
_RESPONSE_BATCH_SIZE = 500
# Pages to prefetch in the next crawl round for each usable page of a series. This bounds wasted
# requests by a multiple of the useful ones, regardless of how the pages are numbered.
_PREFETCH_PER_PAGE = 4


class Service(Protocol):
    """A URL fetcher that allows ``guesses_per_page`` speculative requests for each page found."""

    guesses_per_page: int

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Return (url, status, body) per distinct non-null ``url``, with nulls for no response.

        The result is lazy and every action repeats the requests, so write it out before reusing it.
        """


def _distinct_urls(urls_df: DataFrame) -> DataFrame:
    return urls_df.select("url").dropna().distinct()


@dataclass(frozen=True)
class RecordedService:
    """Replays responses from a recorded crawl, which has at most one row per URL."""

    responses: DataFrame
    guesses_per_page: int = _PREFETCH_PER_PAGE

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """See ``Service.fetch``."""
        # Force a sort-merge join: bodies compress so well that Spark might try to broadcast them.
        responses_df = self.responses.select(RESPONSE_SCHEMA.names).hint("merge")
        return _distinct_urls(urls_df).join(responses_df, "url", "left")


@dataclass(frozen=True)
class WebService:
    """Sends one GET per URL from the executors, with no retries.

    At most ``tasks * threads`` requests are in flight at once. URLs come from fetched documents,
    so any without an ``allowed`` prefix are skipped and get a null status and body.
    ``opener`` has the signature of ``urlopen`` and can add headers or a proxy.
    """

    tasks: int = 16
    threads: int = 8
    timeout_seconds: float = 30.0
    allowed: tuple[str, ...] = ("https://", "http://")
    opener: Callable = urlopen
    guesses_per_page: int = _PREFETCH_PER_PAGE

    @classmethod
    def for_sites_of(cls, urls: Iterable[str]) -> "WebService":
        """Create a service restricted to the origins of the given URLs."""
        return cls(allowed=tuple(sorted({urljoin(url, "/") for url in urls})))

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """See ``Service.fetch``."""
        # Avoid capturing ``self`` in the closures, so executors do not need this package installed.
        opener = self.opener
        allowed_prefixes = self.allowed
        num_threads = self.threads
        timeout = self.timeout_seconds

        def fetch_url(url: str) -> tuple[int | None, str | None]:
            if not url.startswith(allowed_prefixes):
                return None, None
            try:
                try:
                    response = opener(url, timeout=timeout)
                except HTTPError as error:
                    response = error
                with response:
                    return response.status, response.read().decode(
                        "utf-8-sig", errors="replace"
                    )
            except (OSError, HTTPException, ValueError):
                return None, None

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    for offset in range(0, batch.num_rows, _RESPONSE_BATCH_SIZE):
                        urls = batch["url"].slice(offset, _RESPONSE_BATCH_SIZE)
                        statuses, bodies = zip(*pool.map(fetch_url, urls.to_pylist()))
                        arrays = pa.array(statuses, pa.int32()), pa.array(
                            bodies, urls.type
                        )
                        yield pa.record_batch(
                            [urls, *arrays], ["url", "status", "body"]
                        )

        partitioned_df = _distinct_urls(urls_df).repartition(self.tasks, "url")
        return partitioned_df.mapInArrow(fetch_partition, RESPONSE_SCHEMA)
