"""Decode raw catalogue responses (url, status, body) into ship pages and films.

A response is *usable* if its status is 200 and its body is a JSON object of the expected schema.
Decoding never raises or drops rows. It adds a ``problem`` column: null if usable, otherwise the
first of ``no_answer``, ``bad_status``, ``bad_json``, ``missing_key`` and ``bad_value`` to apply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    is_variant_null,
    isnull,
    transform,
    when,
)

from lobbycard.functions.dates import parse_date
from lobbycard.functions.documents import (
    STRICT_JSON_OPTIONS,
    has_key,
    parse_json_object,
    get_variant_string,
    cast_variant,
)
from lobbycard.functions.text import exceeds_width
from lobbycard.model import RESPONSE_SCHEMA, COLUMN_WIDTHS

_SHIP_TYPE = "struct<name: string, films: array<string>>"


def is_film_url(url_col: str = "url") -> Column:
    """Return whether the URL points to a film. Any other URL is treated as a page."""
    return col(url_col).contains("/films/")


def url_kind(url_col: str = "url") -> Column:
    """Classify the URL as ``film`` or ``page``."""
    return when(is_film_url(url_col), "film").otherwise("page")


def is_first_page(url_col: str = "url") -> Column:
    """Return whether the URL points to the first page of a catalogue series."""
    return col(url_col).endswith("?page=1")


def is_usable() -> Column:
    """Return whether a decoded response passed validation."""
    return isnull("problem")


def _decode(
    responses_df: DataFrame,
    keys: dict[str, str],
    bad_value: Column,
    **output_exprs: Column
) -> DataFrame:
    """Parse and validate ``body``. ``bad_value`` and outputs may use ``keys`` as typed columns."""
    passthrough_cols = [name for name in responses_df.columns if name != "body"]
    parsed_df = responses_df.select(
        "*", parse_json_object("body", keys).alias("_object")
    )
    has_first_key, has_second_key = (has_key("body", key, col(key)) for key in keys)
    problem = (
        when(isnull("status"), "no_answer")
        .when(col("status") != 200, "bad_status")
        .when(isnull("_object"), "bad_json")
        .when(~(has_first_key & has_second_key), "missing_key")
        .when(bad_value, "bad_value")
    )
    validated_df = parsed_df.select("*", "_object.*").withColumn("problem", problem)
    decoded_cols = (
        when(is_usable(), expr).alias(name) for name, expr in output_exprs.items()
    )
    return validated_df.select(*passthrough_cols, "problem", *decoded_cols)


def decode_pages(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``problem``, ``next_url`` and ``ships``, an array of (name, films)."""

    def parse_ship(entry: Column) -> Column:
        return when(
            entry.startswith("{"), from_json(entry, _SHIP_TYPE, STRICT_JSON_OPTIONS)
        )

    # Read entries as strings and parse each one, so a malformed entry cannot invalidate its page.
    return _decode(
        responses_df,
        {"next": "string", "results": "array<string>"},
        bad_value=isnull("results"),
        next_url=col("next"),
        ships=transform("results", parse_ship),
    )


def decode_films(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``problem``, ``film_name`` and the parsed ``release_date``."""
    title = get_variant_string(col("title"))
    release_date = parse_date(cast_variant(col("release_date"), "string"))
    is_invalid_date = release_date.isNull() & ~is_variant_null("release_date")
    return _decode(
        responses_df,
        {"title": "variant", "release_date": "variant"},
        bad_value=title.isNull()
        | exceeds_width(title, COLUMN_WIDTHS["film_name"])
        | is_invalid_date,
        film_name=title,
        release_date=release_date,
    )


def save_as_json(responses_df: DataFrame, path: str) -> None:
    """Archive responses as JSON Lines in a new directory, keeping each body as a raw string."""
    responses_df.select(RESPONSE_SCHEMA.names).write.json(path)


def read_saved_json(spark: SparkSession, path: str) -> DataFrame:
    """Read archived responses, failing on a corrupt record rather than silently losing a page."""
    return (
        spark.read.schema(RESPONSE_SCHEMA)
        .options(**STRICT_JSON_OPTIONS)
        .json(path, mode="FAILFAST")
    )
