"""Address normalization. Case folding is ASCII-only, so locale and Unicode rules cannot merge distinct values."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
)


def ascii_upper(text: Column) -> Column:
    """Convert only the ASCII letters a-z to uppercase."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def full_address() -> Column:
    """Concatenate a site's address lines without trimming. Return an empty string if both are null."""
    return concat_ws(" ", "addressinfo.addressline1", "addressinfo.addressline2")


def normalize_state(state: Column) -> Column:
    """Remove periods from a state, then trim and uppercase it, since formatting varies between listings."""
    return ascii_upper(trim(replace(state, lit("."))))


def normalize_street(address_line: Column) -> Column:
    """Normalize a street address to uppercase alphanumeric tokens separated by single spaces."""
    return trim(regexp_replace(ascii_upper(address_line), "[^A-Z0-9]+", " "))


def normalize_postcode(postcode: Column) -> Column:
    """Strip a postcode's suffix, surrounding spaces and leading zeros, which vary between listings."""
    return ltrim(trim(substring_index(postcode, "-", 1)), lit("0"))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a string."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
