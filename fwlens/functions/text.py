"""String helpers built from JVM-side expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its comma: a closed quoted part that may hold commas (and
# "" for a quote) with the text after it, or else any text up to the next comma.
# Possessive quantifiers keep long quoted parts from recursing per character.
_CSV_FIELD = r',(?:"([^"]*+(?:""[^"]*+)*+)"([^,]*+)|([^,]*+))'


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, FF, VT).

    Spark's ``trim`` removes only the space character.
    """
    return F.trim(col, F.lit(" \t\r\n\f\v"))


def rstrip_ws(col: Column) -> Column:
    """Remove trailing white space only."""
    return F.regexp_replace(col, r"\s+\z", "")


def drop_one_trailing_cr(col: Column) -> Column:
    """Remove exactly one carriage return at the very end of a line."""
    return F.when(col.endswith("\r"), F.regexp_replace(col, r"\r\z", "")).otherwise(col)


def is_blank(col: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return col.rlike(r"^\s*\z")


def empty_to_null(col: Column) -> Column:
    """NULL for empty text. ``nullif`` evaluates ``col`` once, where a condition and its result would do so twice."""
    return F.nullif(col, F.lit(""))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of field values.

    Commas separate fields. Where a field begins with a quote that is closed
    later, commas in between belong to it, both quotes are dropped, and a
    doubled quote between them stands for one. Everything else, such as text
    after the closing quote or a quote never closed, is kept as written.
    """
    part = lambda group: F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(group))
    # Only one of the two kinds of field matches, so the other's parts are empty.
    quoted = F.zip_with(part(1), part(2), lambda inside, after: F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after))
    return F.when(line.contains('"'), F.zip_with(quoted, part(3), lambda a, b: F.concat(a, b))).otherwise(F.split(line, ","))
