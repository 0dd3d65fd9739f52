"""Field extraction from the message part of a firewall log line.

A message looks like
``2024 10:15:30.123 PM [RULE]IN=eth0 OUT= SRC=a.b.c.d (host) DST=.. DF PROTO=TCP SPT=.. DPT=..``.
Each field is taken from the *first* occurrence of its marker, so an ICMP
error that quotes another packet keeps its outer protocol and source while
its port comes from the quoted packet, whose ``DPT=`` is the first one.

A message is long and its fields are short, so each search of the message
takes only what the field needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fwlens.functions.text import empty_to_null, strip_ws

_HOSTNAME = r"^[^\s(]+\s*\(([^)]*)\)"
# All parts after the marker may be empty, so this never goes on to a later marker.
_SOURCE_AND_NAME = r"SRC=([^\s(]*+(?:\s*+\([^)]*+\))?)"

# Starts with the letters, so the search passes over all other text quickly.
_DF_TOKEN = r"DF(?<!\SDF)(?!\S)"


def policy(message: Column) -> Column:
    """Text between the first ``[`` and the next ``]``, as written; NULL when empty or absent."""
    return empty_to_null(F.regexp_extract(message, r"^[^\[]*\[([^\]]*)\]", 1))


def protocol(message: Column) -> Column:
    """The run of non-white-space characters right after the first ``PROTO=``."""
    return empty_to_null(F.regexp_extract(message, r"PROTO=(\S*)", 1))


def source_and_name(message: Column) -> Column:
    """The text after the first ``SRC=`` as far as the source and its parenthesised name go; empty when absent."""
    return F.regexp_extract(message, _SOURCE_AND_NAME, 1)


def source_after(after_src: Column) -> Column:
    """Characters after ``SRC=`` up to white space, ``(`` or the end."""
    return empty_to_null(F.regexp_extract(after_src, r"^[^\s(]*", 0))


def hostname_after(after_src: Column) -> Column:
    """The parenthesised reverse name right after the source, trimmed.

    ``''`` for ``()``; NULL when no parenthesised name follows the source.
    """
    named = after_src.endswith(")") & after_src.rlike(_HOSTNAME)
    return F.when(named, strip_ws(F.regexp_extract(after_src, _HOSTNAME, 1)))


def dest_port(message: Column) -> Column:
    """Decimal digits right after the first ``DPT=`` as INT; NULL if none or out of range."""
    return empty_to_null(F.regexp_extract(message, r"DPT=(\d*)", 1)).try_cast("int")


def dont_fragment(message: Column) -> Column:
    """True when ``DF`` stands as a whole white-space-delimited token.

    A plain substring test runs first, so most lines never reach the pattern.
    """
    token = message.contains("DF") & message.rlike(_DF_TOKEN)
    return F.coalesce(token, F.lit(False))


def is_ipv6(source_col: Column) -> Column:
    return source_col.contains(":")


def source(message: Column) -> Column:
    return source_after(source_and_name(message))


def hostname(message: Column) -> Column:
    return hostname_after(source_and_name(message))
