"""Column expressions for parsing the free-text `tags` of map elements."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collate,
    lower,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from ebbroute.defaults import SETTLEMENT_CLASSES

_DECIMAL_PATTERN = r"\A\s*(?<sign>[+-]?)(?=[0-9.])(?<whole>[0-9]*)(?:\.[0-9]*)?\s*\z"


def tag(key: str) -> Column:
    """Return the value of a tag, or null if it is missing."""
    return col("tags")[key]


def tag_is(key: str, value: str) -> Column:
    """Test whether a tag equals `value`. Never returns null."""
    return tag(key).eqNullSafe(value)


def is_place(classes: Sequence[str] = SETTLEMENT_CLASSES) -> Column:
    """Test whether the element is a harbour, or a settlement with a population tag."""
    is_settlement = tag("population").isNotNull() & tag("place").isin(*classes)
    return tag_is("harbour", "yes") | is_settlement


def parse_integer(text: Column) -> Column:
    """Truncate a plain decimal string to an int. Invalid text or 32-bit overflow returns null."""
    digits = regexp_replace(text, _DECIMAL_PATTERN, "${sign}0${whole}")
    return when(text.rlike(_DECIMAL_PATTERN), digits.try_cast("int"))


def parse_population() -> Column:
    """Parse the population tag as an integer, returning null if it is invalid or negative."""
    population = parse_integer(tag("population"))
    return when(population >= 0, population)


def normalise_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC, then trim and lowercase it."""

    @pandas_udf("string")
    def to_nfc(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC")

    # With the default collation, lowercasing would depend on the JVM locale.
    return collate(lower(collate(trim(to_nfc(name)), "UNICODE")), "UTF8_BINARY")
