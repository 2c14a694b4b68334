"""String length checks and text normalisation for comparisons."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    java_method,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    translate,
    trim,
    when,
)


def exceeds_width(text: Column | str, width: int) -> Column:
    """Check whether the text is too long for a ``varchar(width)`` column. False for null."""
    return coalesce(length(rtrim(text)) > width, lit(False))


def fold_name(name: Column | str) -> Column:
    """Normalise a name to lowercase Unicode NFC, trimming it and collapsing repeated spaces."""
    # Spark SQL has no Unicode normalisation function, but it ships with ICU.
    nfc_name = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        coalesce(name, lit("")),
        lit(False),
    )
    return when(isnotnull(name), regexp_replace(trim(lower(nfc_name)), " +", " "))


def fold_address(address: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it is blank."""
    normalised = translate(
        trim(address), string.ascii_uppercase, string.ascii_lowercase
    )
    return when(trim(address) != "", normalised)
