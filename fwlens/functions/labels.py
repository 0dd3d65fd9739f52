"""Rules for the lookup table's ``country`` column, which is both a value and a status.

NULL means registered but never looked up; a country name means resolved; a
bare two-letter code means the code had no name; ``unknown`` or ``''`` mean
the registry gave no code; an error text means the lookup failed, and only
errors mentioning HTTP are retried.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fwlens.functions.text import rstrip_ws, strip_ws

UNKNOWN = "unknown"


def needs_lookup(country: Column) -> Column:
    """Pending: never looked up (NULL) or failed with a retryable HTTP error."""
    return country.isNull() | country.ilike("%http%")


def unresolved_in_batch(country: Column) -> Column:
    """Unresolved as the per-export reports see it; exact and case-sensitive.

    A bare code (two characters), an HTTP failure label (starting ``HTTP``),
    ``''`` or ``unknown``. NULL is not unresolved.
    """
    return F.coalesce(
        (F.length(country) == 2)
        | country.startswith("HTTP")
        | country.isin("", UNKNOWN),
        F.lit(False),
    )


def unresolved_in_history(country: Column) -> Column:
    """Unresolved as the historical reports see it; looser about case.

    ``''``, two characters, containing ``http`` in any case, or ``unknown``
    in any case. NULL is not unresolved.
    """
    return F.coalesce(
        (country == "")
        | (F.length(country) == 2)
        | country.ilike("%http%")
        | (F.lower(country) == UNKNOWN),
        F.lit(False),
    )


def error_label(error: Column) -> Column:
    """Short label for a failed lookup: the text before the first ``http:``
    (case-sensitive), trailing white space removed."""
    return rstrip_ws(F.substring_index(error, "http:", 1))


def clean_code(code: Column) -> Column:
    """Registry country code trimmed and upper-cased; NULL when empty."""
    c = F.upper(strip_ws(code))
    return F.when(c != "", c)
