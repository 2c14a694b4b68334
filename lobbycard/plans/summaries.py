"""Aggregate reports over the warehouse and the source sales.

The warehouse repeats a purchase's price for each film, so summing it directly overstates revenue.
Summaries that do not group by film first deduplicate to one row per purchase.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    year,
)

from lobbycard.functions.dates import truncate_to_month
from lobbycard.functions.numbers import sum_or_zero
from lobbycard.model import (
    PRICE,
    PRICE_TOTAL,
    PURCHASE_KEY,
    SALE_ORDER_COLUMNS,
    WAREHOUSE_KEY,
)
from lobbycard.operators.joins import lookup_join, pack_key
from lobbycard.operators.measured import stash
from lobbycard.operators.rows import greatest_per_key
from lobbycard.operators.sketches import find_heavy_hitters
from lobbycard.plans.catalogue import read_pages, get_ship_posters
from lobbycard.plans.sales import extract_sales, read_sales
from lobbycard.plans.warehouse import read_warehouse

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The KLL sketch is exact for up to this many values. Beyond that, its rank error is about
# 0.1 percent.
_QUANTILE_SKETCH_SIZE = 2048


def deduplicate_purchases(warehouse_df: DataFrame) -> DataFrame:
    """Keep one row per poster and customer: the highest-ranked by ``SALE_ORDER_COLUMNS``."""
    return greatest_per_key(warehouse_df, PURCHASE_KEY, SALE_ORDER_COLUMNS)


def summarize_sales(
    warehouse_df: DataFrame, dimensions: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate ``row_count``, ``customers``, ``price_total`` and ``extra_aggs`` by ``dimensions``.

    Unless grouping by a film column, purchases are deduplicated first so each price counts once.
    """
    by_film = not {"film_name", "date_filmed"}.isdisjoint(dimensions)
    sales_df = warehouse_df if by_film else deduplicate_purchases(warehouse_df)
    # Customers are unique per poster after deduplication, so skip the distinct count's shuffle.
    count_fn = (
        count if "poster_content" in dimensions and not by_film else count_distinct
    )
    return sales_df.groupBy(*dimensions).agg(
        count("*").alias("row_count"),
        count_fn("cust_id").alias("customers"),
        F.sum("price").alias("price_total"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )


def summary_by_film(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return row, customer and poster counts, total price, and first and last sale per film."""
    summary_df = summarize_sales(
        read_warehouse(spark, data_dir, store_dir),
        ["film_name"],
        date_filmed=F.max("date_filmed"),
        posters=count_distinct("poster_content"),
        first_sale=F.min("source_timestamp"),
        last_sale=F.max("source_timestamp"),
    )
    metric_cols = ("row_count", "customers", "posters", "price_total")
    return summary_df.select(
        "film_name", "date_filmed", *metric_cols, "first_sale", "last_sale"
    )


def summary_by_poster(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return purchase, customer and film counts and the deduplicated price total per poster."""
    warehouse_df = read_warehouse(spark, data_dir, store_dir)
    totals_df = summarize_sales(warehouse_df, ["poster_content"])
    totals_df = totals_df.withColumnRenamed("row_count", "purchases")
    film_counts_df = warehouse_df.groupBy(col("poster_content").alias("poster")).agg(
        count_distinct("film_name").alias("films")
    )
    return totals_df.join(
        film_counts_df, col("poster_content").eqNullSafe(col("poster"))
    ).drop("poster")


def summary_cube(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate purchases over a cube of sales rep, promo code and year.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from actual nulls. Its bits mark
    the rolled-up dimensions: 4 for sales rep, 2 for promo code and 1 for year.
    """
    dimensions = ["sales_rep", "promo_code", "sale_year"]
    cube_df = (
        deduplicate_purchases(read_warehouse(spark, data_dir, store_dir))
        .withColumn("sale_year", year("source_timestamp"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("purchases"),
            count_distinct("cust_id").alias("customers"),
            F.sum("price").alias("price_total"),
        )
    )
    return cube_df.select(
        "rolled_up", *dimensions, "purchases", "customers", "price_total"
    )


def film_price_allocation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Allocate each purchase's price equally among its films, so film totals sum to revenue."""
    warehouse_df = read_warehouse(spark, data_dir, store_dir)
    deduped = stash(greatest_per_key(warehouse_df, WAREHOUSE_KEY, SALE_ORDER_COLUMNS))
    purchases_df = greatest_per_key(
        deduped.frame, PURCHASE_KEY, SALE_ORDER_COLUMNS, films=count("*")
    )
    price_lookup = deduped.derive(
        pack_key(purchases_df.select(*PURCHASE_KEY, "price", "films"), PURCHASE_KEY)
    )
    joined_df = lookup_join(
        pack_key(deduped.frame.select(*WAREHOUSE_KEY), PURCHASE_KEY),
        price_lookup,
        ["_key"],
    )
    return joined_df.groupBy("film_name").agg(
        count("*").alias("purchases"),
        count_if(col("films") == 1).alias("sole_purchases"),
        sum_or_zero(col("price").cast("double") / col("films")).alias(
            "allocated_price"
        ),
    )


def monthly_starship_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ship posters with all distinct sales per month, by sale count and total price."""
    # Pre-aggregate to one row per poster and month so that a best seller cannot skew the join.
    poster_totals_df = (
        extract_sales(spark, data_dir)
        .groupBy(
            "poster_content", truncate_to_month("source_timestamp").alias("sale_month")
        )
        .agg(count("*").alias("sales"), F.sum("price").alias("price"))
    )
    ships_df = get_ship_posters(read_pages(spark, data_dir)).withColumn(
        "is_ship", lit(True)
    )
    ship_sales, ship_price = (
        when(col("is_ship"), col(name)) for name in ("sales", "price")
    )
    monthly_df = (
        poster_totals_df.join(ships_df, "poster_content", "left")
        .groupBy("sale_month")
        .agg(
            F.sum("sales").alias("sale_count"),
            sum_or_zero(ship_sales).alias("ship_sale_count"),
            sum_or_zero("price").cast(PRICE_TOTAL).alias("price_total"),
            sum_or_zero(ship_price).cast(PRICE_TOTAL).alias("ship_price_total"),
        )
    )
    return monthly_df.withColumn(
        "ship_share", col("ship_sale_count") / col("sale_count")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile price of each ship poster's distinct sales.

    The sketch stores integer cents rather than doubles, so each estimate is an actual sale price.
    """
    price_cents = (col("price") * 100).cast("long")
    ship_lookup = stash(get_ship_posters(read_pages(spark, data_dir)))
    priced_df = read_sales(spark, data_dir).dropna(subset=["price"])
    ship_sales_df = lookup_join(
        priced_df, ship_lookup, ["poster_content"], "semi"
    ).distinct()
    sketches_df = ship_sales_df.groupBy("poster_content").agg(
        count("*").alias("sale_count"),
        kll_sketch_agg_bigint(price_cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantile_cols = (
        (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(19,0)")
            / 100
        )
        .cast(PRICE)
        .alias(name)
        for name, rank in _QUANTILES.items()
    )
    return sketches_df.select("poster_content", "sale_count", *quantile_cols)


def frequent_posters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find posters that make up at least ``share`` of the source rows, using a single-pass sketch.

    The threshold is lowered by 10 percent so that sketch error causes no false negatives.
    """
    heavy_hitters_df = find_heavy_hitters(
        read_sales(spark, data_dir), col("poster_content"), 0.9 * share
    )
    return heavy_hitters_df.toDF("poster_content", "sale_rows", "total_rows")
