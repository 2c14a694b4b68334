"""Point-in-time classification of web captures against a URL blocklist.

A blocklist is a log of timestamped entries. These are converted to validity intervals per pattern,
and an as-of join finds the most recently started interval at each fetch time. Both steps are
partitioned by time range to avoid skew from heavily captured hosts or patterns with long histories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
)

from lobbycard.llm.frames import materialize_result, unnest_columns, nest_columns
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import stash
from lobbycard.operators.ordering import forward_fill
from lobbycard.operators.rows import greatest_per_key, union_by_name

# Supported actions, in increasing precedence for entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# An optional scheme and user, the host, an optional port, and the path without query or fragment.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def _parse_url(url_col: str) -> dict[str, Column]:
    """Split a URL into lowercase host ``labels`` and path ``segments``."""
    host = lower(regexp_extract(url_col, _URL_PATTERN, 1))
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    return {
        "labels": array_remove(split(host, r"\."), ""),
        "segments": array_remove(split(path, "/"), ""),
    }


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments).alias("pattern")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (pattern, action, listed_at, expires_at) to disjoint intervals per pattern.

    A pattern is a host with an optional path. An entry is valid from ``listed_at`` until it expires
    or the pattern's next entry supersedes it; superseded entries are never reactivated. Returns
    (pattern, action, valid_from, valid_to), where ``valid_to`` is exclusive and null if open-ended.

    A null ``expires_at`` means no expiry. Entries without a host, a date or one of ``ACTIONS`` are
    ignored. Timestamp ties are resolved in favour of block, then allow, then the later expiry.
    """
    parsed = entries.select("pattern", "action", "listed_at", "expires_at")
    parsed = parsed.withColumns(_parse_url("pattern")).filter(size("labels") > 0)
    valid_entries = parsed.select(
        _build_pattern(col("labels"), col("segments")),
        col("listed_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
        col("expires_at").isNull().alias("lasting"),
        col("expires_at").cast("timestamp"),
        "action",
    ).filter("strength > 0 AND valid_from IS NOT NULL")
    deduplicated = greatest_per_key(
        valid_entries,
        ["pattern", "valid_from"],
        ["strength", "lasting", "expires_at", "action"],
    )
    with_next_start = forward_fill(
        deduplicated, ["pattern"], [desc("valid_from")], "valid_from", "next"
    )
    intervals = with_next_start.filter("action != 'remove'").select(
        "pattern", "action", "valid_from", least("next", "expires_at").alias("valid_to")
    )
    return intervals.filter("valid_to IS NULL OR valid_from < valid_to")


def _expand_url_patterns(
    visits: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each visit into its domain suffix and path prefix patterns, to the given depths."""
    parsed = visits.withColumns(_parse_url("url")).filter(size("labels") > 0)
    host_depths = sequence(lit(1), least(size("labels"), lit(max_labels)))
    path_depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    parsed = parsed.withColumn("host_depth", explode(host_depths))
    parsed = parsed.withColumn("path_depth", explode(path_depths))
    domain = F.slice("labels", -col("host_depth"), col("host_depth"))
    pattern = _build_pattern(domain, F.slice("segments", 1, col("path_depth")))
    return parsed.select("url", "at", "host_depth", "path_depth", pattern)


def _find_most_specific_entries(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific active ``entry`` for each visit (url, at) that matches one."""
    depths = {name: F.max(size(parts)) for name, parts in _parse_url("pattern").items()}
    intervals = stash(build_validity_intervals(entries), **depths)
    max_labels, max_segments = (intervals.metrics[name] or 1 for name in depths)
    candidates = _expand_url_patterns(visits.distinct(), max_labels, max_segments)
    listed_patterns = intervals.reshape(intervals.frame.select("pattern").distinct())
    timeline = union_by_name(
        intervals.frame.selectExpr("pattern", "valid_from AS at", "struct(*) AS begun"),
        lookup_join(candidates, listed_patterns, ["pattern"], "semi"),
    )
    # Interval rows have a null URL, so they sort before visits with the same timestamp.
    as_of = forward_fill(timeline, ["pattern"], ["at", "url"], "begun", "entry")
    active = as_of.filter("url IS NOT NULL AND entry IS NOT NULL")
    active = active.filter("entry.valid_to IS NULL OR at < entry.valid_to")
    best_matches = greatest_per_key(
        active, ["url", "at"], ["host_depth", "path_depth", "entry"]
    )
    return best_matches.select("url", "at", "entry")


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture (url, fetched_at) using the entries active at its fetch time.

    A pattern matches its host and all subdomains, and its path and all subpaths. The active entry
    with the longest host, then the longest path, takes precedence. Adds or overwrites ``blocked``
    and that entry's ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    Returns one row per input row, including duplicates. Unmatched rows are not blocked and have
    null entry columns. This also applies to a null or hostless URL, a null time or an empty list.
    """
    visit_cols = [
        col("url").cast("string"),
        col("fetched_at").cast("timestamp").alias("at"),
    ]
    visits = captures.select(*visit_cols).dropna()
    best_matches = materialize_result(
        captures.sparkSession, lambda: _find_most_specific_entries(visits, entries)
    )
    joined = lookup_join(
        nest_columns(captures, *visit_cols), best_matches, ["url", "at"], "left"
    )
    entry_cols = {
        name: col("entry")[name] for name in joined.schema["entry"].dataType.names
    }
    return unnest_columns(
        joined, blocked=entry_cols["action"].eqNullSafe("block"), **entry_cols
    )
