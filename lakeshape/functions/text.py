"""String cleaning, case conversion, slicing and search. All functions propagate nulls."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName

# Characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, including the tabs, line breaks and non-breaking spaces that ``trim`` keeps."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_blank(text: ColumnOrName) -> Column:
    """Return the stripped text, or null if it is blank."""
    return F.nullif(strip(text), F.lit(""))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every sequence of letters. Unlike ``initcap``, this converts "o'neil ac/dc" to "O'Neil Ac/Dc"."""

    def capitalize(token: Column) -> Column:
        first_char = F.substring(token, 1, 1)
        # Lowercase the whole token, because the form of a Greek sigma depends on the preceding letter.
        rest = F.substr(F.lower(token), F.length(F.lower(first_char)) + 1)
        return F.when(
            first_char.rlike(r"\p{L}"), F.concat(F.upper(first_char), rest)
        ).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join first and last name with a space. Return null if either is null, since a partial name is misleading."""
    return F.concat(first_name, F.lit(" "), last_name)


def split_on(text: ColumnOrName, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty strings."""
    return F.split(text, re.escape(separator), -1)


def slice_text(text: ColumnOrName, start: int, stop: int) -> Column:
    """Slice like Python's ``text[start:stop]``: zero-based, exclusive stop, negative indexes count from the end."""

    def resolve_index(index: int) -> Column:
        return (
            F.lit(index) if index >= 0 else F.greatest(F.length(text) + index, F.lit(0))
        )

    return F.substr(
        text,
        resolve_index(start) + 1,
        F.greatest(resolve_index(stop) - resolve_index(start), F.lit(0)),
    )


def find_text(text: ColumnOrName, substring: str) -> Column:
    """Return the zero-based index of the first occurrence of ``substring``, or -1 if not found."""
    return F.instr(text, substring) - 1
