"""Ship poster recommendations based on popularity and association rules.

A poster's score for a customer is its share of all purchases plus the confidence of the rules
"customers who bought A bought B immediately before or after", averaged over the posters the
customer owns. Rules are mined from consecutive purchases, so training is linear in the number of
purchases. The result is the exact top N over all posters, even though only a small candidate set
is scored per customer.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import stash
from lobbycard.operators.ordering import forward_fill, number_rows, top_per_group
from lobbycard.operators.rows import union_by_name
from lobbycard.plans.catalogue import read_pages, get_ship_posters
from lobbycard.plans.sales import read_sales

TRAINING_CUTOFF_DATE = date(2024, 7, 1)

# Minimum support and confidence for a rule. Confidence is smoothed with a pseudo-count in the
# denominator, so that rarely bought posters do not produce overconfident rules.
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.005
PRIOR_NEIGHBOURS = 20
# Votes are summed as integer multiples of this unit, so ties do not depend on summation order.
_VOTE_UNIT = 1e-15


def _mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Return (poster, offer, confidence) rules for posters frequently bought consecutively."""
    with_current = purchases.withColumn("this", struct("poster", "buyers"))
    with_previous = forward_fill(
        with_current, ["cust_id"], ["first_bought", "poster"], "this", "last"
    )
    symmetric_pairs = with_previous.dropna(subset=["last"]).selectExpr(
        "stack(2, this.poster, this.buyers, last.poster, last.poster, last.buyers, this.poster)"
    )
    pairs = symmetric_pairs.toDF("poster", "buyers", "offer")
    pair_counts = pairs.groupBy(pairs.columns).count()
    confidence = col("count") / (2 * col("buyers") + PRIOR_NEIGHBOURS)
    rules = pair_counts.filter(
        (col("count") >= MIN_SUPPORT) & (confidence >= MIN_CONFIDENCE)
    )
    return rules.select("poster", "offer", confidence.alias("confidence"))


def _get_popular_candidates(
    purchases: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Return (cust_id, offer) rows covering each customer's ``count`` most popular unowned posters.

    Poster IDs are popularity ranks. Each required poster is either in the top ``count`` or within
    ``count`` ranks after an owned one, which avoids a cross join of customers and posters.
    """
    top_owned = purchases.filter(col("poster") < col("owns") + count).select(
        "cust_id", "poster"
    )
    start_ranks = union_by_name(
        top_owned, customers.select("cust_id", lit(0).alias("poster"))
    )
    next_ranks = sequence(col("poster") + 1, col("poster") + count)
    return start_ranks.select("cust_id", explode(next_ranks).alias("offer"))


def recommend(sales: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unpurchased posters and their scores per customer in ``sales``."""
    grouped_sales = sales.groupBy("cust_id", "poster_content")
    first_purchases = stash(
        grouped_sales.agg(F.min("source_timestamp").alias("first_bought"))
    )
    popularity = first_purchases.frame.groupBy("poster_content").agg(
        F.count("*").alias("buyers")
    )
    posters = stash(
        number_rows(popularity, [desc("buyers"), "poster_content"], "poster")
    )
    customers = first_purchases.derive(
        first_purchases.frame.groupBy("cust_id").agg(F.count("*").alias("owns"))
    )
    purchases = lookup_join(first_purchases.frame, posters, ["poster_content"]).drop(
        "poster_content"
    )
    purchases = stash(
        lookup_join(purchases, customers, ["cust_id"], keys_like=first_purchases.frame)
    ).frame

    vote = (col("confidence") / col("owns") / _VOTE_UNIT).cast("long").alias("vote")
    signals = union_by_name(
        lookup_join(
            purchases, stash(_mine_association_rules(purchases)), ["poster"]
        ).select("cust_id", "offer", vote),
        _get_popular_candidates(purchases, customers.frame, count),
        purchases.select(
            "cust_id", col("poster").alias("offer"), lit(True).alias("is_owned")
        ),
    )
    candidates = (
        signals.groupBy("cust_id", col("offer").alias("poster"))
        .agg(F.sum("vote").alias("votes"), F.max("is_owned").alias("is_owned"))
        .filter(isnull("is_owned"))
    )
    score = (
        col("buyers") / max(first_purchases.rows, 1) + zeroifnull("votes") * _VOTE_UNIT
    )
    scored = lookup_join(candidates, posters, ["poster"]).withColumn("score", score)
    recommendations = top_per_group(
        scored, ["cust_id"], [desc("score"), "poster"], count
    )
    return recommendations.select("cust_id", "place", "poster_content", "score")


def recommend_posters(
    spark: SparkSession,
    data_dir: str,
    training_ends: date = TRAINING_CUTOFF_DATE,
    count: int = 5,
) -> DataFrame:
    """Recommend ``count`` new ship posters per customer, using sales before ``training_ends``."""
    sales = read_sales(spark, data_dir).select(
        "cust_id", "poster_content", "source_timestamp"
    )
    training = sales.dropna().filter(col("source_timestamp") < training_ends)
    ship_posters = stash(get_ship_posters(read_pages(spark, data_dir)))
    return recommend(
        lookup_join(training, ship_posters, ["poster_content"], "semi"), count
    )
