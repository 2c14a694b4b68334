"""Tests for response decoding and archiving. The malformed documents are synthetic."""

from datetime import date

from lobbycard.model import QUARANTINED_PAGES, RESPONSE_SCHEMA
from lobbycard.plans.catalogue import scan_ship_pages
from lobbycard.sources.responses import (
    decode_films,
    decode_pages,
    read_saved_json,
    save_as_json,
)
from lobbycard.sources.store import Store
from tests.support import (
    assert_same_rows,
    frame,
    make_page,
    page_url,
    to_sorted_rows,
    session_with,
)


def make_responses_df(spark, bodies):
    return frame(spark, RESPONSE_SCHEMA, [(body, 200, body) for body in bodies])


def test_decode_pages_classifies_errors(spark):
    expected_errors = {
        '{"next": null, "results": []}': None,
        ' {\n "r\\u0065sults": [1, null], "next": "x", "extra": {"a": 1, "a": 2}}\n': None,
        '{"results": [{"crew": 1, "crew": 2}, {}], "next": null}': None,
        '{"next": null, "results": []} and more': "bad_json",
        '{"next": null, "results": []}, {}': "bad_json",
        '{"next": null, "results": []}]': "bad_json",
        '{"next": null, "results": []': "bad_json",
        '[{"next": null, "results": []}]': "bad_json",
        "{'next': null, 'results': []}": "bad_json",
        "null": "bad_json",
        "": "bad_json",
        None: "bad_json",
        '{"results": []}': "missing_key",
        '{"Next": null, "results": []}': "missing_key",
        '{"next": null, "results": null}': "bad_value",
        '{"next": null, "results": {}}': "bad_value",
        '{"next": null, "results": "[]"}': "bad_value",
        '{"results": {"a": [1]}, "next": null}': "bad_value",
        '{"results": "", "next": null}': "bad_value",
    }
    decoded_df = decode_pages(make_responses_df(spark, expected_errors))
    assert dict(decoded_df.select("url", "problem").collect()) == expected_errors


def test_decode_films_classifies_errors(spark):
    expected_errors = {
        '{"title": "", "release_date": null}': None,
        '{"title": "1984", "release_date": "1984-10-10"}': None,
        '{"studio": {"title": "x"}, "release_date": null}': "missing_key",
        '{"title": "x"}': "missing_key",
        '{"title": null, "release_date": null}': "bad_value",
        '{"title": 1984, "release_date": null}': "bad_value",
        '{"title": ["x"], "release_date": null}': "bad_value",
        '{"title": "x", "release_date": 1984}': "bad_value",
        '{"title": "x", "release_date": ""}': "bad_value",
    }
    decoded_df = decode_films(make_responses_df(spark, expected_errors))
    assert dict(decoded_df.select("url", "problem").collect()) == expected_errors


def test_only_status_200_responses_are_decoded(spark):
    body = '{"title": "Caf\\u00e9 \\ud83d\\ude80", "release_date": "1977-05-04"}'
    responses_df = frame(
        spark, RESPONSE_SCHEMA, [("u", status, body) for status in (None, 200, 201)]
    )
    assert to_sorted_rows(decode_films(responses_df).drop("url")) == [
        (None, "no_answer", None, None),
        (200, None, "Café 🚀", date(1977, 5, 4)),
        (201, "bad_status", None, None),
    ]


def test_malformed_entry_does_not_invalidate_page(spark):
    body = '{"next": null, "results": [7, {"films": "x"}, {"name": "a", "films": ["f", null]}]}'
    ships = decode_pages(make_responses_df(spark, [body])).first().ships
    assert ships == [None, (None, None), ("a", ["f", None])]


def test_duplicate_key_decoding_is_independent_of_session_config(spark):
    duplicate_key_json = '{"crew": 1, "crew": 2}'
    page_body = f'{{"next": {duplicate_key_json}, "results": [{{"name": "a", "x": 1, "x": 2, "films": []}}]}}'
    film_body = f'{{"title": {duplicate_key_json}, "release_date": null}}'
    for allow_duplicates in ("true", "false"):
        session = session_with(
            spark, {"spark.sql.variant.allowDuplicateKeys": allow_duplicates}
        )
        assert decode_pages(make_responses_df(session, [page_body])).first().ships == [
            ("a", [])
        ]
        assert (
            decode_films(make_responses_df(session, [film_body])).first().problem
            == "bad_value"
        )


def test_archive_round_trip_is_lossless(spark, tmp_path):
    rows = [("a", 200, '{\r\n "x": "\\"é\u2028"}'), ("b", None, None), ("c", 500, "")]
    save_as_json(frame(spark, RESPONSE_SCHEMA, rows), str(tmp_path / "saved"))
    assert_same_rows(read_saved_json(spark, str(tmp_path / "saved")), rows)


def test_large_page_is_archived_and_decoded_without_truncation(spark, tmp_path):
    large_page = make_page(1, None, {"notes": "x" * 21_000_000, "name": "Heron"})
    save_as_json(
        frame(spark, RESPONSE_SCHEMA, [large_page.values()]), str(tmp_path / "saved")
    )
    decoded_df = decode_pages(read_saved_json(spark, str(tmp_path / "saved")))
    assert decoded_df.first().ships == [("Heron", None)]


def test_scan_quarantines_invalid_pages(spark, awkward_dir, tmp_path):
    scan_ship_pages(spark, awkward_dir, str(tmp_path))
    quarantined_df = Store(spark, str(tmp_path)).read(QUARANTINED_PAGES)
    assert to_sorted_rows(quarantined_df) == [
        (page_url(5), 404, "bad_status", '{"error": "gone"}')
    ]
