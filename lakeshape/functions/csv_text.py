"""Decode bytes and parse CSV text for files that Spark's CSV reader can't load as a single table."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName, as_column

LATIN_1 = "ISO-8859-1"

# The delimiter is ';' and the quote character is '"'. Possessive quantifiers keep matching linear and non-recursive.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_VALID_FIELD = rf'{_QUOTED_FIELD_PREFIX}"|(?!")[^;\r\n]*+'
_ANY_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?)?+[^;\r\n]*+'


def is_utf8(charset: str) -> bool:
    """Return whether ``charset`` is UTF-8 or one of its aliases."""
    return codecs.lookup(charset).name == "utf-8"


def transcode_latin1(latin1_text: ColumnOrName, charset: str) -> Column:
    """Reinterpret text read as Latin-1 in another single-byte charset, returning null if any byte is undefined.

    Spark supports few charsets, but Latin-1 decodes each byte to one character, which can then be translated.
    """
    charset_chars = bytes(range(256)).decode(charset, "replace")
    if len(charset_chars) != 256:
        raise ValueError(f"{charset} is neither UTF-8 nor a single-byte charset")
    char_map = {
        chr(byte): char for byte, char in enumerate(charset_chars) if char != chr(byte)
    }
    undefined_bytes = [
        f"\\x{ord(byte):02x}"
        for byte in char_map
        if char_map[byte] == "\N{REPLACEMENT CHARACTER}"
    ]
    translated = F.translate(latin1_text, "".join(char_map), "".join(char_map.values()))
    return F.when(
        ~as_column(latin1_text).rlike("|".join(undefined_bytes) or "(?!)"), translated
    )


def decode_bytes(content: ColumnOrName, charset: str) -> Column:
    """Decode bytes as UTF-8 or a single-byte charset, stripping any UTF-8 BOM. Invalid input returns null."""
    content = as_column(content)
    bom = F.lit(codecs.BOM_UTF8)
    content = F.when(
        F.substring(content, 1, 3) == bom, F.substr(content, F.lit(4))
    ).otherwise(content)
    if is_utf8(charset):
        return F.try_validate_utf8(content.cast("string"))
    return transcode_latin1(F.decode(content, LATIN_1), charset)


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records, preserving quoted newlines. An unclosed quote consumes the rest."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?=[^\r\n]){_ANY_FIELD}(?:;{_ANY_FIELD})*+"), 0
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields. Return null if a quoted field is unclosed or has text after its closing quote."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated_record = F.concat(record, F.lit(";"))
    fields = F.regexp_extract_all(terminated_record, F.lit(f"({_VALID_FIELD});"), 1)
    return F.when(
        terminated_record.rlike(rf"\A(?:(?:{_VALID_FIELD});)++\z"),
        F.transform(fields, unquote),
    )
