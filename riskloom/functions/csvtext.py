"""RFC-4180 field splitting of CSV text lines, on the JVM.

A line is split at commas outside double quotes. A field wrapped in double quotes is unquoted
and its doubled quotes are collapsed; an unquoted empty field is NULL while a quoted empty field
is the empty string; all other text is kept exactly, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field with the comma before it: plain text and quoted parts, in which commas don't count.
# Repetition is possessive: it never has to go back, and takes no stack however long a field is.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"$'
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """The raw (still quoted) fields of a line as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD), F.lit(1))


def decode_field(raw: Column) -> Column:
    """Unquote one raw field: quoted -> inner text with "" collapsed; empty -> NULL."""
    inner = F.regexp_extract(raw, _QUOTED, 1)
    return (F.when(raw.rlike(_QUOTED), F.regexp_replace(inner, '""', '"'))
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw))


def decoded_fields(line: str | Column) -> Column:
    """Decoded fields of a line. Lines without any double quote take a plain split."""
    text = _col(line)
    plain = F.transform(F.split(text, ",", -1), lambda x: F.nullif(x, F.lit("")))
    return F.when(text.contains('"'), F.transform(split_fields(text), decode_field)).otherwise(plain)


def is_integer_text(value: Column) -> Column:
    return value.rlike(INTEGER_TEXT)


def is_decimal_text(value: Column) -> Column:
    return value.rlike(DECIMAL_TEXT)
