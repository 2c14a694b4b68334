from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest

from lobbycard.plans import recommend
from lobbycard.streaming.sales_sql import SHIP_SALES_SQL
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    frame,
    to_sorted_rows,
    run_sql,
    session_with,
)


def split_by_date(data_dir):
    """Split sales into training and holdout sets at the training cutoff date.

    Return each customer's training posters in first-purchase order, the number of
    training buyers per poster, and the holdout (customer, poster) pairs.
    """
    sales_query = (
        f"SELECT source_timestamp, cust_id, poster_content FROM ({SHIP_SALES_SQL})"
    )
    first_purchase_dates = defaultdict(dict)
    holdout_pairs = set()
    sales = [
        sale
        for sale in to_sorted_rows(run_sql(data_dir, sales_query))
        if None not in sale
    ]
    for sale_date, customer, poster in sales:
        if sale_date < recommend.TRAINING_CUTOFF_DATE:
            first_purchase_dates[customer].setdefault(poster, sale_date)
        else:
            holdout_pairs.add((customer, poster))
    buyer_counts = Counter(
        poster for dates in first_purchase_dates.values() for poster in dates
    )
    histories = {
        customer: [
            poster
            for *_, poster in sorted((dates[p], -buyer_counts[p], p) for p in dates)
        ]
        for customer, dates in first_purchase_dates.items()
    }
    return histories, buyer_counts, holdout_pairs


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_recommendations_match_brute_force_scoring(request, spark, data):
    data_dir = request.getfixturevalue(data)
    histories, buyer_counts, _ = split_by_date(data_dir)
    support = Counter(
        frozenset(pair) for owned in histories.values() for pair in pairwise(owned)
    )

    def score_rule(antecedent, consequent):
        pair_count = support[frozenset([antecedent, consequent])]
        confidence = pair_count / (
            2 * buyer_counts[antecedent] + recommend.PRIOR_NEIGHBOURS
        )
        is_strong = (
            pair_count >= recommend.MIN_SUPPORT
            and confidence >= recommend.MIN_CONFIDENCE
        )
        return confidence if is_strong else 0

    recommendations = defaultdict(list)
    for customer, *recommendation in to_sorted_rows(
        recommend.recommend_posters(spark, data_dir)
    ):
        recommendations[customer].append(recommendation)
    assert recommendations.keys() <= histories.keys()
    for customer, owned in histories.items():
        scores = {
            candidate: buyer_counts[candidate] / buyer_counts.total()
            + sum(score_rule(p, candidate) for p in owned) / len(owned)
            for candidate in buyer_counts.keys() - owned
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [rank for rank, _, _ in recommendations[customer]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for _, _, score in recommendations[customer]] == pytest.approx(
            top_scores
        )
        assert [
            scores.pop(poster) for _, poster, _ in recommendations[customer]
        ] == pytest.approx(top_scores)


def test_recommendations_outperform_best_seller_baseline_on_holdout(spark, medium_dir):
    histories, buyer_counts, holdout_pairs = split_by_date(medium_dir)
    best_sellers = sorted(
        buyer_counts, key=lambda poster: (-buyer_counts[poster], poster)
    )
    baseline = {
        (customer, poster)
        for customer, owned in histories.items()
        for poster in [p for p in best_sellers if p not in owned][:5]
    }
    recommendations_df = recommend.recommend_posters(spark, medium_dir).select(
        "cust_id", "poster_content"
    )
    assert len(holdout_pairs & set(to_sorted_rows(recommendations_df))) > len(
        holdout_pairs & baseline
    )


def test_recommends_remaining_posters_when_customer_owns_nearly_all(shuffling_spark):
    sale_date = date(2024, 1, 1)
    posters = [f"p{number:03}" for number in range(200)]
    unpurchased = [posters[0], posters[120], posters[199]]
    sales = [
        (1 if poster in unpurchased else 2, poster, sale_date) for poster in posters
    ]
    schema = "cust_id long, poster_content string, source_timestamp date"
    recommendations_df = recommend.recommend(
        frame(shuffling_spark, schema, sales), 5
    ).filter("cust_id = 2")
    assert [row[2] for row in to_sorted_rows(recommendations_df)] == unpurchased


def test_recommendations_do_not_depend_on_history_partitioning(spark):
    # Three customers buy the same posters in the same order, and the others buy one each.
    sales = [
        (customer, f"p{n}", date(2024, 1, n))
        for n in range(1, 32)
        for customer in (-1, -2, -3, n)
    ]
    schema = "cust_id long, poster_content string, source_timestamp date"
    partitioned_session = session_with(
        spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "16"}
    )
    baseline_df, partitioned_df = (
        recommend.recommend(frame(s, schema, sales), 2)
        for s in (spark, partitioned_session)
    )
    assert {
        row.poster_content for row in baseline_df.filter("cust_id = 20").collect()
    } == {"p19", "p21"}
    assert_same_rows(partitioned_df, baseline_df)
