"""Models that relate demographics to ``mean_year``, the mean release year of a customer's films."""

import math
import operator
from functools import partial
from itertools import zip_longest

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lobbycard.model import UNKNOWN_BIRTH_YEAR
from lobbycard.operators.clustering import refine_clusters
from lobbycard.operators.measured import stash
from lobbycard.operators.ordering import number_rows
from lobbycard.operators.regression import fit_least_squares
from lobbycard.operators.rows import create_literal_df
from lobbycard.plans.audiences import customer_films, read_profiles, with_known_birth
from lobbycard.plans.warehouse import read_warehouse
from lobbycard.schemas import DOUBLE, LONG, STRING, build_schema
from lobbycard.session import run_concurrently

RECENT_YEAR_THRESHOLD = 1985
NUM_FOLDS = 5
NUM_CLUSTERS = 5

_REGRESSION_FEATURES = ("birth_year", "household_size", "income")
_FIT_SCHEMA = build_schema(
    term=STRING, coefficient=DOUBLE, customers=LONG, r_squared=DOUBLE
)
# Segments are hashed into this many one-hot features, regardless of their cardinality.
_NUM_SEGMENT_FEATURES = 16


def compute_mean_release_years(warehouse: DataFrame) -> DataFrame:
    """Compute ``mean_year`` over the distinct films of each customer who has a dated film."""
    return (
        customer_films(warehouse).groupBy("cust_id").agg(avg("year").alias("mean_year"))
    )


def fit_release_year_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Regress ``mean_year`` on birth year, household size and income by ordinary least squares.

    Returns one row per term. The coefficients are null if there is no unique solution.
    """
    profiles = with_known_birth(
        read_profiles(spark, data_dir, *_REGRESSION_FEATURES)
    ).dropna()
    mean_years = compute_mean_release_years(read_warehouse(spark, data_dir, store_dir))
    fit = fit_least_squares(
        mean_years.join(profiles, "cust_id"), "mean_year", _REGRESSION_FEATURES
    )
    terms = zip_longest(("intercept", *_REGRESSION_FEATURES), fit.coefficients)
    return create_literal_df(
        spark, [(*term, fit.rows, fit.r_squared) for term in terms], _FIT_SCHEMA
    )


def _demographic_features() -> Column:
    """Build the feature array from row-level values only, to prevent leakage between folds."""
    birth_year, household_size, income = map(col, _REGRESSION_FEATURES)
    # Centre each numeric feature on a typical value, so filling nulls with zero imputes that value.
    numeric_features = [
        when(birth_year > UNKNOWN_BIRTH_YEAR, least(birth_year, lit(2100)) - 1975.0),
        log(when(household_size > 0, household_size / 2)),
        log(when(income > 0, income / 50_000)),
    ]
    segment_bucket = pmod(xxhash64("segment"), _NUM_SEGMENT_FEATURES)
    return array(
        *(zeroifnull(feature) for feature in numeric_features),
        *(feature.isNull().cast("double") for feature in numeric_features),
        *(
            (segment_bucket == bucket).cast("double")
            for bucket in range(_NUM_SEGMENT_FEATURES)
        ),
    )


def _out_of_fold_log_odds(
    customers: DataFrame, fold: int, labelled: int, recent: int
) -> Column:
    """Return a log-odds expression from a model trained on all folds except ``fold``.

    ``labelled`` is the number of training examples and ``recent`` the number of positive ones.
    """
    if recent in (0, labelled):
        return lit(math.log((recent + 1) / (labelled - recent + 1)))
    training = customers.filter(
        (col("fold") != fold) & isnotnull("prefers_recent")
    ).select(
        array_to_vector("features").alias("features"),
        col("prefers_recent").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=50).fit(training)
    terms = zip_with(
        "features", lit(model.coefficients.toArray().tolist()), operator.mul
    )
    return aggregate(terms, lit(model.intercept), operator.add)


def predict_era_preference(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict each profile's probability of preferring recent films from demographics alone.

    Predictions come from a logistic regression trained only on the other folds, so they can be
    evaluated against ``prefers_recent`` without a separate test set.
    """
    profiles = read_profiles(spark, data_dir, "segment", *_REGRESSION_FEATURES)
    mean_years = compute_mean_release_years(read_warehouse(spark, data_dir, store_dir))
    labelled = profiles.join(mean_years, "cust_id", "left").select(
        "cust_id",
        pmod("cust_id", NUM_FOLDS).cast("int").alias("fold"),
        (col("mean_year") >= RECENT_YEAR_THRESHOLD).alias("prefers_recent"),
        _demographic_features().alias("features"),
    )
    labels = (
        when(col("fold") != fold, col("prefers_recent")) for fold in range(NUM_FOLDS)
    )
    label_counts = array(*(array(count(label), count_if(label)) for label in labels))
    customers = stash(labelled, training_counts=label_counts)
    fit_tasks = (
        partial(_out_of_fold_log_odds, customers.frame, fold, *fold_counts)
        for fold, fold_counts in enumerate(customers.metrics["training_counts"])
    )
    # Apply the coefficients as a column expression to score all folds in a single scan.
    log_odds = coalesce(
        *(
            when(col("fold") == fold, logit)
            for fold, logit in enumerate(run_concurrently(spark, *fit_tasks))
        )
    )
    return customers.frame.withColumn("probability", 1 / (1 + exp(-log_odds))).drop(
        "features"
    )


def cluster_buyers_by_era(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group customers into five clusters by birth year and ``mean_year`` using k-means.

    Clusters are initialised from ``mean_year`` quintiles, and the final fit is never worse than
    that. ``distance`` is the customer's distance from the cluster centroid, in years.
    """
    profiles = with_known_birth(read_profiles(spark, data_dir, "birth_year"))
    customers = profiles.join(
        compute_mean_release_years(read_warehouse(spark, data_dir, store_dir)),
        "cust_id",
    )
    ranked = stash(number_rows(customers, ["mean_year", "cust_id"], "position"))
    initial_cluster = expr(
        f"int((position - 1) * {NUM_CLUSTERS} DIV {max(ranked.rows, 1)})"
    )
    clustered = refine_clusters(
        ranked.frame, ("birth_year", "mean_year"), initial_cluster, NUM_CLUSTERS
    )
    return clustered.drop("position")
