from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from lobbycard.functions.dates import (
    parse_date,
    parse_day_first_date,
    utc_day,
    utc_hour,
)
from lobbycard.functions.text import fold_address, fold_name, exceeds_width
from tests.support import frame, session_with


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    settings = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "+05:45",
    }
    session = session_with(spark, settings)

    def assert_outputs(column_fn, expected, data_type="string"):
        input_df = frame(
            session, f"value {data_type}", [(value,) for value in expected]
        )
        results = input_df.select(column_fn(col("value"))).toArrow()[0].to_pylist()
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_parse_date_accepts_only_valid_dates_in_exact_format(check):
    malformed = [
        None,
        "",
        "1977",
        "1977-5-4",
        " 1977-05-04",
        "1977-05-04\n",
        "1977-05-04T00",
    ]
    invalid_dates = ["2023-02-29", "1900-02-29", "0000-01-01", "2024-13-01"]
    valid_dates = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    check(parse_date, {**valid_dates, **dict.fromkeys(malformed + invalid_dates)})


def test_parses_day_first_dates(check):
    check(
        parse_day_first_date,
        {"1977-25-05": date(1977, 5, 25), "1977-05-25": None, "x": None},
    )


def test_width_counts_code_points_but_not_trailing_spaces(check):
    expected = {
        "🚀🚀🚀": False,
        "abc   ": False,
        " abc": True,
        "abc\t": True,
        None: False,
    }
    check(lambda text: exceeds_width(text, 3), expected)


def test_normalizes_names_and_email_addresses(check):
    check(
        fold_name,
        {"  ZOE\u0308   II ": "zo\u00eb ii", "a\tb": "a\tb", "": "", None: None},
    )
    # The email addresses are synthetic test data.
    check(
        fold_address,
        {" Kim@Mail.test ": "kim@mail.test", "É@X.test": "É@x.test", "  ": None},
    )


def test_utc_buckets_ignore_session_time_zone(check):
    post_epoch, pre_epoch = (
        datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
        for year in (2024, 1969)
    )
    check(utc_day, {ts: ts.date() for ts in (post_epoch, pre_epoch)}, "timestamp")
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0)
        for ts in (post_epoch, pre_epoch)
    }
    check(utc_hour, expected_hours, "timestamp")
