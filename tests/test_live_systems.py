"""Test the database and web connectors against an embedded database and an HTTP stub."""

import io
import uuid
from collections import Counter
from datetime import date
from itertools import pairwise
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from lobbycard.model import (
    RESPONSE_SCHEMA,
)
from lobbycard.plans import crawl
from lobbycard.plans.crawl import crawl_pages, create_url_df
from lobbycard.sources.tables import read_table
from lobbycard.sources.web import RecordedService, WebService
from tests.support import (
    SITE,
    assert_same_rows,
    frame,
    make_page,
    page_url,
    make_response,
    to_sorted_rows,
)


def make_stub_service(responses, log_path):
    """Build a service that returns canned responses and logs each requested URL to a file."""
    responses_by_url = {response["url"]: response for response in responses}

    def open_url(url, timeout):
        with log_path.open("a") as log_file:
            log_file.write(url + "\n")
        response = responses_by_url.get(url, {"status": 404, "body": "gone"})
        if response["status"] is None:
            raise URLError(f"no answer within {timeout} seconds")
        body = io.BytesIO(response["body"].encode())
        if response["status"] >= 400:
            raise HTTPError(url, response["status"], "refused", {}, body)
        return addinfourl(body, {}, url, response["status"])

    return WebService(tasks=2, allowed=(SITE,), opener=open_url)


def test_fetch_deduplicates_urls_and_returns_failures_as_rows(spark, tmp_path):
    ok_url, missing_url, timeout_url = (f"{SITE}/{name}" for name in ("a", "b", "c"))
    service = make_stub_service(
        [make_response(ok_url, "é"), make_response(timeout_url, "", None)],
        tmp_path / "log",
    )
    responses_df = service.fetch(
        create_url_df(
            spark, [ok_url, ok_url, missing_url, timeout_url, None, "file:///secret"]
        )
    )
    assert to_sorted_rows(responses_df) == [
        ("file:///secret", None, None),
        (ok_url, 200, "é"),
        (missing_url, 404, "gone"),
        (timeout_url, None, None),
    ]
    assert sorted((tmp_path / "log").read_text().split()) == [
        ok_url,
        missing_url,
        timeout_url,
    ]


def test_crawl_returns_exactly_the_linked_pages(spark, tmp_path):
    cursor_url = f"{SITE}/more?cursor=x"
    linked_pages = [
        make_page(page_number, page_number + 1) for page_number in range(3, 12)
    ]
    linked_pages += [
        make_page(1, 3),
        make_response(page_url(12), {"next": cursor_url, "results": []}),
    ]
    linked_pages += [make_response(cursor_url, {"next": page_url(5), "results": []})]
    service = make_stub_service([*linked_pages, make_page(2, 2)], tmp_path / "log")
    crawled_df = crawl_pages(service, create_url_df(spark, [page_url(1)]))
    assert_same_rows(crawled_df, [response.values() for response in linked_pages])
    assert max(Counter((tmp_path / "log").read_text().split()).values()) == 1


def test_crawl_ignores_links_beyond_last_page(spark, tmp_path):
    unreachable_pages = [
        make_page(page_number, page_number + 1) for page_number in range(2, 20_000)
    ]
    service = make_stub_service(
        [make_page(1, None), *unreachable_pages], tmp_path / "log"
    )
    crawled_df = crawl_pages(service, create_url_df(spark, [page_url(1)]))
    assert_same_rows(crawled_df, [make_page(1, None).values()])
    assert len((tmp_path / "log").read_text().split()) < 2000


def test_crawl_stops_prefetching_after_misses(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(crawl, "_MOST_WAVES_APART", 3)
    page_numbers = [1, *range(1000, 8000, 1000), None]
    linked_pages = [
        make_page(page_number, next_page)
        for page_number, next_page in pairwise(page_numbers)
    ]
    crawled_df = crawl_pages(
        make_stub_service(linked_pages, tmp_path / "log"),
        create_url_df(spark, [page_url(1)]),
    )
    assert_same_rows(crawled_df, [response.values() for response in linked_pages])
    assert len((tmp_path / "log").read_text().split()) <= 5 * len(linked_pages)


def test_crawl_fetches_long_series_in_few_batches(spark):
    linked_pages = [
        make_page(page_number, page_number + 1).values()
        for page_number in range(1, 1500)
    ]
    service = Mock(wraps=RecordedService(frame(spark, RESPONSE_SCHEMA, linked_pages)))
    service.guesses_per_page = RecordedService.guesses_per_page
    crawled_df = crawl_pages(service, create_url_df(spark, [page_url(1)]))
    assert_same_rows(crawled_df, [*linked_pages, (page_url(1500), None, None)])
    assert service.fetch.call_count <= 5


def test_allowlist_contains_only_seed_url_sites():
    assert WebService.for_sites_of([page_url(1), page_url(1, series=2)]).allowed == (
        f"{SITE}/",
    )
