from datetime import date

import numpy as np
import pytest

from lobbycard.operators.regression import fit_least_squares
from lobbycard.plans import models
from tests.support import (
    assert_same_rows,
    frame,
    read_dicts,
    to_sorted_rows,
    run_sql,
    write_data_dir,
)

CUSTOMERS_SQL = """
FROM buyer_profiles LEFT JOIN (
    SELECT cust_id, avg(released) AS mean_year
    FROM (SELECT DISTINCT cust_id, film_name, year(date_filmed) AS released FROM film_sales)
    GROUP BY cust_id
) USING (cust_id) ORDER BY cust_id
"""
REGRESSION_FEATURES = ["birth_year", "household_size", "income"]


def read_customers(data_dir):
    return run_sql(data_dir, CUSTOMERS_SQL).to_pandas()


def write_customer_data(tmp_path, points):
    """Write one customer with one film sale for each (birth year, release year) pair."""
    profiles = [
        {"cust_id": cust_id, "birth_year": birth_year}
        for cust_id, (birth_year, _) in enumerate(points)
    ]
    sales = [
        {
            "cust_id": cust_id,
            "film_name": "Tide",
            "date_filmed": date(release_year, 1, 1),
        }
        for cust_id, (_, release_year) in enumerate(points)
    ]
    return write_data_dir(tmp_path, buyer_profiles=profiles, film_sales=sales)


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (len(labels) - positive_count))


def test_fit_matches_numpy_lstsq(spark, medium_dir):
    train_pdf = (
        read_customers(medium_dir)
        .query("birth_year > 1900")
        .dropna(subset=[*REGRESSION_FEATURES, "mean_year"])
    )
    design_matrix = np.column_stack(
        [np.ones(len(train_pdf)), train_pdf[REGRESSION_FEATURES]]
    )
    coefficients, [rss], *_ = np.linalg.lstsq(design_matrix, train_pdf.mean_year)
    r_squared = 1 - rss / (train_pdf.mean_year.var(ddof=0) * len(train_pdf))
    fit_by_term = {
        row.term: row[1:]
        for row in models.fit_release_year_model(spark, medium_dir).collect()
    }
    for term, coefficient in zip(["intercept", *REGRESSION_FEATURES], coefficients):
        assert fit_by_term[term] == pytest.approx(
            (coefficient, len(train_pdf), r_squared), rel=1e-7
        )


def test_fit_without_customers_returns_null_coefficients(spark, empty_dir):
    expected = [(term, None, 0, None) for term in ["intercept", *REGRESSION_FEATURES]]
    assert_same_rows(models.fit_release_year_model(spark, empty_dir), expected)


def test_collinearity_detection_is_exact(spark):
    def fit(rows):
        return fit_least_squares(
            frame(spark, "a int, b int, y double", rows), "y", ["a", "b"]
        )

    collinear_rows = [(a, 3 * a + 1, float(a)) for a in (1, 5, 700_000_000)]
    assert fit(collinear_rows) == (3, [], None)
    assert fit([*collinear_rows, (2, 8, 2.0)]).coefficients
    assert fit([(0, 0, 0.1), (1, 0, 0.1), (0, 1, 0.1)]) == (
        3,
        pytest.approx([0.1, 0, 0]),
        None,
    )


def test_out_of_fold_auc_meets_birth_year_baseline(spark, medium_dir):
    customers_pdf = read_customers(medium_dir)
    scored_pdf = (
        models.predict_era_preference(spark, medium_dir).orderBy("cust_id").toPandas()
    )
    assert (
        scored_pdf.cust_id.equals(customers_pdf.cust_id)
        and (scored_pdf.fold == scored_pdf.cust_id % 5).all()
    )
    has_label = customers_pdf.mean_year.notna()
    prefers_recent = customers_pdf.mean_year >= 1985
    assert scored_pdf.prefers_recent.notna().equals(has_label)
    assert (scored_pdf.prefers_recent == prefers_recent)[has_label].all()
    birth_years = customers_pdf.birth_year.where(customers_pdf.birth_year > 1900)
    baseline_auc = area_under_curve(
        birth_years.fillna(birth_years.mean())[has_label], prefers_recent[has_label]
    )
    assert (
        area_under_curve(scored_pdf.probability[has_label], prefers_recent[has_label])
        > baseline_auc - 0.01
    )


def test_out_of_fold_predictions_have_no_label_leakage(spark, small_dir, tmp_path):
    sales = [
        (
            {**row, "date_filmed": date(2020, 1, 1)}
            if (row["cust_id"] or 1) % 5 == 0
            else row
        )
        for row in read_dicts(small_dir, "film_sales")
    ]
    profiles = read_dicts(small_dir, "buyer_profiles")
    relabelled_dir = write_data_dir(tmp_path, film_sales=sales, buyer_profiles=profiles)
    before_df, after_df = (
        models.predict_era_preference(spark, data_dir)
        .where("fold = 0")
        .drop("prefers_recent")
        for data_dir in (small_dir, relabelled_dir)
    )
    assert_same_rows(after_df, before_df)


def test_all_edge_case_profiles_get_valid_probabilities(
    spark, awkward_dir, empty_dir, tmp_path
):
    single_class_dir = write_customer_data(tmp_path, [(1970, 1960), (None, 1961)])
    for data_dir in (awkward_dir, empty_dir, single_class_dir):
        predictions = to_sorted_rows(models.predict_era_preference(spark, data_dir))
        assert [row[:2] for row in predictions] == [
            (cust_id, cust_id % 5) for cust_id in read_customers(data_dir).cust_id
        ]
        assert all(0 <= row[-1] <= 1 for row in predictions)


def assert_good_clusters(spark, data_dir):
    expected_pdf = (
        read_customers(data_dir).query("birth_year > 1900").dropna(subset="mean_year")
    )
    actual_pdf = (
        models.cluster_buyers_by_era(spark, data_dir)
        .orderBy("mean_year", "cust_id")
        .toPandas()
    )
    columns = ["cust_id", "birth_year", "mean_year"]
    assert_same_rows(
        *(pdf[columns].itertuples(index=False) for pdf in (actual_pdf, expected_pdf))
    )
    points = actual_pdf[columns[1:]]
    assert set(actual_pdf.cluster_id) == set(
        range(min(5, len(points.drop_duplicates())))
    )
    if len(actual_pdf):
        centroids = points.groupby(actual_pdf.cluster_id).mean().to_numpy()
        distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
        assert np.allclose(
            actual_pdf.distance, distances[actual_pdf.index, actual_pdf.cluster_id]
        )
        assert (actual_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
        quintile_residuals = points - points.groupby(
            5 * actual_pdf.index // len(actual_pdf)
        ).transform("mean")
        assert (actual_pdf.distance**2).sum() <= (
            quintile_residuals**2
        ).to_numpy().sum() + 1e-9


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_clustering_is_no_worse_than_quintile_baseline(request, spark, data):
    assert_good_clusters(spark, request.getfixturevalue(data))


@pytest.mark.parametrize(
    "points",
    [
        [(1970, 1980)] * 7,
        [(1970, 1980), (1971, 1980), (1990, 2000)] * 3,
        [(1970, 1980)] * 200 + [(1971, 1980), (1972, 1980), (1990, 2000), (2000, 1950)],
        [(1970, 1950 + n) for n in range(50)] * 4,
    ],
    ids=["one point", "three points", "five points, one crowded", "even line"],
)
def test_clustering_handles_degenerate_inputs(spark, tmp_path, points):
    assert_good_clusters(spark, write_customer_data(tmp_path, points))
