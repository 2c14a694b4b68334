"""Flattened tables and reporting jobs for the ship and film catalogue."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    substr,
    when,
)

from lobbycard.files import UniqueFolder
from lobbycard.functions.numbers import sum_or_zero
from lobbycard.model import QUARANTINED_PAGES
from lobbycard.operators.graphs import connected_components
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import WriteResult, stash, stash_concurrently
from lobbycard.plans.sales import count_rows_by_poster, read_sales
from lobbycard.operators.rows import greatest_per_key
from lobbycard.sources.responses import (
    decode_films,
    decode_pages,
    is_film_url,
    is_usable,
    read_saved_json,
    save_as_json,
)
from lobbycard.sources.store import Store
from lobbycard.sources.tables import read_table


class Crawl(NamedTuple):
    """The raw responses (url, status, body) of one crawl, at most one per URL."""

    pages: DataFrame
    films: DataFrame


def read_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    """Read the current crawl from ``data_dir``."""
    return Crawl(
        *(read_table(spark, data_dir, name) for name in ("ship_pages", "film_docs"))
    )


@dataclass(frozen=True)
class Catalogue:
    """A crawl's decoded, materialized pages and films: one row per URL, including unusable ones."""

    pages: WriteResult
    films: WriteResult

    @classmethod
    def decode(cls, crawl: Crawl) -> "Catalogue":
        """Build a catalogue from a crawl's raw responses."""
        return cls(
            *stash_concurrently(decode_pages(crawl.pages), decode_films(crawl.films))
        )

    @classmethod
    def latest_in(cls, fetch_log: DataFrame) -> "Catalogue":
        """Build a catalogue from the latest response per URL, shuffling only decoded values."""

        def get_latest_per_url(decoded: DataFrame) -> DataFrame:
            order_columns = ["fetched_at", "fetch_id"]
            value_columns = decoded.drop("url", *order_columns).columns
            return greatest_per_key(
                decoded, ["url"], order_columns + value_columns
            ).drop(*order_columns)

        pages = fetch_log.filter(~is_film_url())
        films = fetch_log.filter(is_film_url())
        return cls(
            *stash_concurrently(
                get_latest_per_url(decode_pages(pages)),
                get_latest_per_url(decode_films(films)),
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        """Read and decode the current crawl from ``data_dir``."""
        return cls.decode(read_crawl(spark, data_dir))

    def ship_films(self) -> DataFrame:
        """Return one row per ship name (as ``poster_content``) and linked usable film.

        The film columns are ``film_url``, ``film_name`` and ``release_date``. Entries and links
        with no usable film yield one row per ship with these columns null, so no ship is dropped.
        """
        links = explode_ship_entries(self.pages.frame).select(
            col("ship_name").alias("poster_content"),
            explode_outer("films").alias("film_url"),
        )
        films = self.films.reshape(filter_usable_films(self.films.frame))
        joined = lookup_join(
            links.dropna(subset=["poster_content"]), films, ["film_url"], "left"
        )
        matched_url = when(isnotnull("film_name"), col("film_url"))
        return joined.withColumn("film_url", matched_url).distinct()


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the current crawl's pages, for jobs that scan them only once."""
    return decode_pages(read_table(spark, data_dir, "ship_pages"))


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current crawl's usable films from ``data_dir``."""
    return filter_usable_films(decode_films(read_table(spark, data_dir, "film_docs")))


def filter_usable_films(films: DataFrame) -> DataFrame:
    """Filter decoded films to the usable ones, keyed by ``film_url``."""
    return (
        films.filter(is_usable())
        .drop("status", "problem")
        .withColumnRenamed("url", "film_url")
    )


def explode_ship_entries(pages: DataFrame) -> DataFrame:
    """Explode usable pages into ship entries: 1-based ``entry_no``, ``ship_name`` and ``films``."""
    page_columns = [name for name in pages.columns if name != "ships"]
    return pages.select(
        *page_columns, posexplode("ships").alias("_place", "_entry")
    ).select(
        *page_columns,
        (col("_place") + 1).alias("entry_no"),
        col("_entry.name").alias("ship_name"),
        "_entry.films",
    )


def explode_ship_links(pages: DataFrame) -> DataFrame:
    """Return a row per ship entry (named or not) and non-null ``film_url``, keeping duplicates."""
    links = (
        explode_ship_entries(pages)
        .withColumn("film_url", explode("films"))
        .drop("films")
    )
    return links.dropna(subset=["film_url"])


def get_ship_posters(pages: DataFrame) -> DataFrame:
    """Return distinct ship names as ``poster_content``, the exact-match join key for sales."""
    names = explode_ship_entries(pages).select(col("ship_name").alias("poster_content"))
    return names.dropna().distinct()


def scan_ship_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive the crawled pages as JSON files and flatten the archive to one row per ship entry.

    Unusable responses are appended to the page quarantine table with their failure reason.
    """
    store = Store(spark, store_dir)
    archive_path = UniqueFolder(spark, store.root, "pages").path
    save_as_json(read_table(spark, data_dir, "ship_pages"), archive_path)
    pages = decode_pages(
        read_saved_json(spark, archive_path).withColumn("raw_body", col("body"))
    )
    unusable = pages.filter(~is_usable()).select("url", "status", "problem", "raw_body")
    store.publish(
        append={QUARANTINED_PAGES: store.lacking(QUARANTINED_PAGES, unusable)}
    )
    return explode_ship_entries(pages).select(
        col("url").alias("page_url"),
        "entry_no",
        "ship_name",
        array_size("films").alias("film_count"),
        "next_url",
    )


def join_links_to_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the ship-film links to film titles and release dates.

    ``side`` gives each row's match status: ``both``, ``link_only`` or ``film_only``.
    """
    distinct_links = (
        explode_ship_links(read_pages(spark, data_dir))
        .select("film_url", "ship_name")
        .distinct()
    )
    links, films = stash_concurrently(
        distinct_links.withColumn("linked", lit(True)), read_films(spark, data_dir)
    )
    joined = lookup_join(links.frame, films, ["film_url"], "full")
    side = (
        when(isnull("linked"), "film_only")
        .when(isnull("film_name"), "link_only")
        .otherwise("both")
    )
    return joined.select(
        "film_url", "ship_name", "film_name", "release_date", side.alias("side")
    )


def film_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films into franchises, the connected components of the ship-film graph.

    Returns one row per linked film, with its franchise's film, ship and sale row counts. A sale
    counts once per franchise, and each franchise is identified by its minimum film URL.
    """

    # Use a bipartite graph, with node IDs prefixed by type, to avoid generating film pairs.
    def build_node_id(prefix: str, column: str) -> Column:
        return concat(lit(prefix), column)

    links = explode_ship_links(read_pages(spark, data_dir)).dropna(subset=["ship_name"])
    edges = links.select(
        build_node_id("F", "film_url").alias("a"),
        build_node_id("S", "ship_name").alias("b"),
    )
    sale_counts = count_rows_by_poster(read_sales(spark, data_dir))
    sale_counts = sale_counts.select(
        build_node_id("S", "poster_content").alias("node"), "sale_rows"
    )
    film_url = when(col("node").startswith("F"), substr("node", lit(2)))
    nodes = connected_components(edges).join(sale_counts, "node", "left")
    members = stash(nodes.select("component", film_url.alias("film_url"), "sale_rows"))
    franchises = members.frame.groupBy("component").agg(
        F.min("film_url").alias("franchise"),
        count("film_url").alias("film_count"),
        count_if(isnull("film_url")).alias("ship_count"),
        sum_or_zero("sale_rows").alias("sale_rows"),
    )
    films = members.frame.select("component", "film_url").dropna()
    return lookup_join(films, members.derive(franchises, growth=2), ["component"]).drop(
        "component"
    )
