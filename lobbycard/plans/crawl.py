"""Catalogue crawler that parallelizes next-link pagination with speculative prefetching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    try_divide,
    when,
)

from lobbycard.operators.graphs import walk_chains
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import Measured, WriteResult, stash
from lobbycard.operators.rows import create_literal_df, union_by_name
from lobbycard.plans.catalogue import Crawl, read_crawl, read_pages, explode_ship_links
from lobbycard.schemas import STRING, build_schema
from lobbycard.session import run_concurrently
from lobbycard.sources.responses import (
    decode_films,
    decode_pages,
    is_first_page,
    is_usable,
)
from lobbycard.sources.store import Store
from lobbycard.sources.tables import read_table
from lobbycard.sources.web import RecordedService, Service, WebService

PAGE_RESPONSES = "ship_pages"
FILM_RESPONSES = "film_docs"

_NUMBERED_PAGE_PATTERN = r"\A(.*[?&]page=)([0-9]{1,15})\z"
# The page numbers to prefetch for a series are held in one array, which must stay small.
_MAX_PREFETCH_PAGES = 1 << 20
# Verify that a link is reachable before prefetching more pages than this. Otherwise a service that
# responds to every page number could keep the crawl running forever.
_INITIAL_PREFETCH_BUDGET = 500
# Compact this many batches into one table to keep query plans small during a long crawl.
_MOST_WAVES_APART = 16


def create_url_df(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``url`` column from a list of URLs."""
    return create_literal_df(spark, [(url,) for url in urls], build_schema(url=STRING))


def _traverse_page_links(first_pages: DataFrame, pages: DataFrame) -> Measured:
    links = pages.select(col("url").alias("node"), col("next_url").alias("target"))
    return walk_chains(first_pages.select(col("url").alias("node")), links)


def _series_prefix() -> Column:
    """Strip the trailing page number, if any, from the URL."""
    return regexp_replace("url", _NUMBERED_PAGE_PATTERN, "$1").alias("series")


def _add_prefetch_urls(pending: DataFrame) -> DataFrame:
    """Return the pending URLs plus the next ``guesses`` pages after each numbered one."""
    page_number = regexp_extract("url", _NUMBERED_PAGE_PATTERN, 2).try_cast("long")
    next_pages = explode(sequence(page_number + 1, page_number + col("guesses"))).alias(
        "page"
    )
    prefetch_urls = pending.select(_series_prefix(), next_pages).selectExpr(
        "series || string(page) AS url"
    )
    return union_by_name(pending.select("url"), prefetch_urls).distinct()


def _get_pending_urls(
    links: DataFrame, fetched: DataFrame, last_batch: DataFrame, prefetch_factor: int
) -> WriteResult:
    """Return unfetched links, with prefetch counts scaled by each series' last-batch successes."""
    pending = (
        links.distinct().join(fetched, "url", "anti").select("url", _series_prefix())
    )
    by_series = union_by_name(
        pending, last_batch.filter(is_usable()).select(_series_prefix())
    ).groupBy("series")
    budget_per_url = try_divide(prefetch_factor * count_if(isnull("url")), count("url"))
    prefetch_count = least(
        greatest(ceil(budget_per_url), lit(1)), lit(_MAX_PREFETCH_PAGES)
    ).alias("guesses")
    return stash(
        pending.join(by_series.agg(prefetch_count), "series"),
        most_guesses=F.max("guesses"),
    )


def crawl_pages(service: Service, first_pages: DataFrame) -> DataFrame:
    """Fetch every page reachable through next links from the ``url`` column of ``first_pages``.

    Following links sequentially would take one batch of requests per page of the longest series,
    so each batch also prefetches subsequent page numbers, scaled by the previous batch's success.
    No URL is requested twice, and prefetched pages that prove unreachable are discarded.
    """
    seed_urls = first_pages.select("url").dropna().distinct()
    prefetch_factor = service.guesses_per_page
    urls_to_fetch = _add_prefetch_urls(
        seed_urls.withColumn("guesses", lit(prefetch_factor))
    )
    batches: list[DataFrame] = []
    while True:
        if len(batches) == _MOST_WAVES_APART:
            batches = [stash(union_by_name(*batches)).frame]
        responses = decode_pages(
            service.fetch(urls_to_fetch).withColumn("raw_body", col("body"))
        )
        batches.append(batch := stash(responses.drop("ships")).frame)
        fetched = union_by_name(*batches)
        pending = _get_pending_urls(
            batch.selectExpr("next_url AS url").dropna(),
            fetched,
            batch,
            prefetch_factor,
        )
        if (
            not pending.rows
            or pending.metrics["most_guesses"] > _INITIAL_PREFETCH_BUDGET
        ):
            reachable = (
                _traverse_page_links(seed_urls, fetched)
                .frame.selectExpr("node AS url")
                .distinct()
            )
            pending = _get_pending_urls(reachable, fetched, batch, prefetch_factor)
            if not pending.rows:
                return fetched.join(reachable, "url").selectExpr(
                    "url", "status", "raw_body AS body"
                )
        urls_to_fetch = _add_prefetch_urls(pending.frame).join(fetched, "url", "anti")


def crawl_catalogue(
    store: Store, service: Service, first_pages: DataFrame, sales: DataFrame
) -> Crawl:
    """Fetch all pages and the films of the sold ships, and publish the responses as one crawl."""
    sold_ship_names = sales.select(col("poster_content").alias("ship_name")).distinct()
    pages, sold_ships = run_concurrently(
        store.spark,
        lambda: store.write(crawl_pages(service, first_pages), PAGE_RESPONSES),
        lambda: stash(sold_ship_names),
    )
    links = explode_ship_links(decode_pages(pages.frame)).selectExpr(
        "ship_name", "film_url AS url"
    )
    films = service.fetch(lookup_join(links, sold_ships, ["ship_name"], "semi"))
    store.publish({PAGE_RESPONSES: pages, FILM_RESPONSES: films})
    return Crawl(store.read(PAGE_RESPONSES), store.read(FILM_RESPONSES))


def crawl_live_catalogue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start_urls: Sequence[str] = (),
) -> DataFrame:
    """Crawl all pages and each sold ship's films, save the responses, and return their statuses.

    If ``start_urls`` (the first page of each series) is given, requests go to the live service.
    Otherwise the same crawl runs offline by replaying the responses saved in ``data_dir``.
    """
    if start_urls:
        service = WebService.for_sites_of(start_urls)
        first_pages = create_url_df(spark, start_urls)
    else:
        saved_crawl = read_crawl(spark, data_dir)
        service = RecordedService(union_by_name(*saved_crawl))
        first_pages = saved_crawl.pages.filter(is_first_page())
    sales = read_table(spark, data_dir, "poster_sales", "poster_content")
    crawl = crawl_catalogue(Store(spark, store_dir), service, first_pages, sales)
    return union_by_name(
        decode_pages(crawl.pages).withColumn("kind", lit("page")),
        decode_films(crawl.films).withColumn("kind", lit("film")),
    ).select("url", "kind", "status", is_usable().alias("usable"), "problem")


def fetch_listed_films(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch each distinct film listed in the ship entries, then save and decode the responses.

    If no ``service`` is given, the film responses saved in ``data_dir`` are replayed.
    """
    service = service or RecordedService(read_table(spark, data_dir, "film_docs"))
    film_urls = explode_ship_links(read_pages(spark, data_dir)).select(
        col("film_url").alias("url")
    )
    store = Store(spark, store_dir)
    store.publish({FILM_RESPONSES: service.fetch(film_urls)})
    return decode_films(store.read(FILM_RESPONSES)).select(
        col("url").alias("film_url"),
        "status",
        is_usable().alias("usable"),
        "film_name",
        "release_date",
    )


def follow_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each series of a saved crawl from its first page and report where and why it ends.

    Intermediate pages are ``linked``. The final page is ``last`` if the series is complete, and
    otherwise ``missing``, ``unusable``, or a ``loop`` back to an already visited page.
    """
    decoded = read_pages(spark, data_dir)
    ship_count = array_size("ships").alias("ship_count")
    pages = stash(
        decoded.select("url", "next_url", ship_count, is_usable().alias("usable"))
    )
    chains = _traverse_page_links(pages.frame.filter(is_first_page()), pages.frame)
    last_hops = chains.derive(
        chains.frame.groupBy("start").agg(F.max("hop").alias("last_hop"))
    )
    visited = chains.frame.withColumnRenamed("node", "url")
    visited = lookup_join(
        lookup_join(visited, pages, ["url"], "left"),
        last_hops,
        ["start"],
        keys_like=visited,
    )
    state = (
        when(isnull("usable"), "missing")
        .when(~col("usable"), "unusable")
        .when(isnull("next_url"), "last")
        .when(col("hop") == col("last_hop"), "loop")
        .otherwise("linked")
    )
    return visited.select(
        col("start").alias("start_url"),
        col("url").alias("page_url"),
        col("hop").cast("int"),
        "ship_count",
        state.alias("state"),
    )
