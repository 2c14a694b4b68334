"""Tests for the physical plan properties that the jobs need to scale."""

import re

import pytest

from lobbycard.jobs import JOBS
from lobbycard.plans.catalogue import read_films, read_pages, explode_ship_links
from lobbycard.sources.tables import read_table
from tests.support import get_executed_plan, session_with

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_each_response_body_is_parsed_once(spark, small_dir):
    for df in (
        explode_ship_links(read_pages(spark, small_dir)),
        read_films(spark, small_dir),
    ):
        assert get_executed_plan(df).count("from_json(ArrayType") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("frequent_posters", {"poster_content"}),
    ],
)
def test_reports_prune_columns_and_avoid_python_udfs(spark, small_dir, name, columns):
    session = session_with(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS[name](session, small_dir))
    assert (
        set(re.findall(r"(\w+):", ",".join(re.findall("ReadSchema: (.*)", plan))))
        == columns
    )
    assert "Python" not in plan
