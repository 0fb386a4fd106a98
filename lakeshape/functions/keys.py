"""Normalize manually entered values into match keys. Values with no usable content become null."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName
from lakeshape.functions.text import non_blank

# Maps each accented lowercase Latin letter to its base letter.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def email_key(address: ColumnOrName) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(non_blank(address))


def phone_key(number: ColumnOrName) -> Column:
    """Remove all non-digit characters from a phone number."""
    return F.nullif(F.regexp_replace(number, "[^0-9]", ""), F.lit(""))


def country_key(country: ColumnOrName) -> Column:
    """Trim and uppercase a country code."""
    return F.upper(non_blank(country))


def name_words(name: ColumnOrName) -> Column:
    """Tokenize a person's name into lowercase words without accents or punctuation."""
    normalized = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_extract_all(
        F.regexp_replace(normalized, r"[\p{M}'’]", ""), F.lit(r"\p{L}++"), 0
    )
