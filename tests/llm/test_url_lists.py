"""The hosts, username and list entries in this module are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

from lobbycard.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, frame, to_sorted_rows

CAPTURES_SCHEMA = "url string, fetched_at timestamp"
ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)


def timestamp_for_day(day_offset):
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def test_point_in_time_join_matches_per_capture_lookup(either_spark):
    rng = random.Random(1)
    patterns_by_specificity = ["m.a.test/x/y", "m.a.test", "a.test/x", "a.test"]
    patterns_by_url = {
        "https://m.a.test/x/y/z": patterns_by_specificity,
        "https://m.a.test/xy": ["m.a.test", "a.test"],
        "https://a.test/x?y": ["a.test/x", "a.test"],
        "https://ma.test/x": [],
    }
    entries = [
        (
            rng.choice(patterns_by_specificity),
            rng.choice(ACTIONS),
            timestamp_for_day(day),
            timestamp_for_day(day + rng.randrange(9)),
        )
        for day in rng.choices(range(60), k=120)
    ]
    captures = [
        (rng.choice(list(patterns_by_url)), timestamp_for_day(rng.randrange(-2, 70)))
        for _ in range(400)
    ]

    def get_expected_decision(url, fetched_at):
        for pattern in patterns_by_url[url]:
            prior_entries = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[2] <= fetched_at
            ]
            latest = max(
                prior_entries,
                key=lambda e: (e[2], ACTIONS.index(e[1]), e[3]),
                default=None,
            )
            if latest and latest[1] != "remove" and fetched_at < latest[3]:
                return latest[1] == "block", *latest[:3]
        return False, None, None, None

    classified_df = classify_captures(
        frame(either_spark, CAPTURES_SCHEMA, captures),
        frame(either_spark, ENTRIES_SCHEMA, entries),
    )
    assert_same_rows(
        classified_df.drop("valid_to"),
        [(*row, *get_expected_decision(*row)) for row in captures],
    )


def test_validity_interval_ends_at_expiry_or_next_entry(spark):
    entries = [
        ("A.test.", "block", timestamp_for_day(1), None),
        ("http://a.test/", "remove", timestamp_for_day(3), None),
        ("a.test", "block", timestamp_for_day(5), timestamp_for_day(6)),
        *[("a.test", "allow", timestamp_for_day(8), None)] * 2,
        ("a.test", None, timestamp_for_day(9), None),
        ("a.test", "block", None, None),
        (None, "block", timestamp_for_day(1), None),
        ("", "block", timestamp_for_day(1), None),
    ]
    assert to_sorted_rows(
        build_validity_intervals(frame(spark, ENTRIES_SCHEMA, entries))
    ) == [
        ("a.test", "allow", timestamp_for_day(8), None),
        ("a.test", "block", timestamp_for_day(1), timestamp_for_day(3)),
        ("a.test", "block", timestamp_for_day(5), timestamp_for_day(6)),
    ]


def test_preserves_all_edge_case_captures(spark):
    blocked_urls = [
        "HTTP://user:word@WWW.A.test.:80/p#f",
        "a.test",
        "//a.test/" + "deep/" * 50_000,
    ]
    unmatched_urls = [
        None,
        "",
        "http://",
        "not a url",
        "http://b.test/a.test",
        "http://a.test@b.test/",
    ]
    rows = [
        (url, timestamp_for_day(1)) for url in 2 * blocked_urls + unmatched_urls
    ] + [("a.test", None)]
    captures_df = with_conflicting_columns(frame(spark, CAPTURES_SCHEMA, rows))
    entries_df = frame(
        spark, ENTRIES_SCHEMA, [("a.test", "block", timestamp_for_day(1), None)]
    )
    classified_df = classify_captures(captures_df, entries_df).select(
        "url", "fetched_at", "at", "blocked"
    )
    expected = [
        (url, fetched_at, "mine", bool(fetched_at) and url in blocked_urls)
        for url, fetched_at in rows
    ]
    assert_same_rows(classified_df, expected)
    assert classify_captures(captures_df, entries_df.limit(0)).filter(
        "NOT blocked"
    ).count() == len(rows)
    assert classify_captures(captures_df.limit(0), entries_df).isEmpty()
