"""Explicit schemas for every input and stored table.

Nothing in the library infers a schema: input tables are read with these
types, and stored tables are created with them, so a malformed file fails
loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw export lines as the collector stores them: one row per line of a delivered file.
EXPORT_LINES = _schema(
    ("delivery_id", T.LongType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)

# Manifest of delivered files; one row per delivery.
EXPORT_FILES = _schema(
    ("delivery_id", T.LongType()),
    ("device", T.StringType()),
    ("export_name", T.StringType()),
    ("delivered_at", T.TimestampType()),
    ("period_start", T.DateType()),
    ("period_end", T.DateType()),
)

# Packet history left by the older single-machine job.
LEGACY_ACTIVITY = _schema(
    ("id", T.LongType()),
    ("dow", T.StringType()),
    ("event_date", T.DateType()),
    ("event_time", T.StringType()),
    ("policy", T.StringType()),
    ("protocol", T.StringType()),
    ("source", T.StringType()),
    ("dpt", T.IntegerType()),
    ("do_not_fragment", T.BooleanType()),
    ("hostname", T.StringType()),
)

# Source address -> country label (or status) table.
LOOKUP = _schema(
    ("source", T.StringType()),
    ("country", T.StringType()),
)

# Recorded registry answers, one row per network.
IP_REGISTRY = _schema(
    ("cidr", T.StringType()),
    ("asn", T.LongType()),
    ("asn_registry", T.StringType()),
    ("asn_country_code", T.StringType()),
    ("error", T.StringType()),
)

# Two-letter code -> country name.
COUNTRY_CODES = _schema(
    ("alpha2", T.StringType()),
    ("name", T.StringType()),
)

# The activity table: one row per packet, keyed by (batch_id, id).
ACTIVITY = _schema(
    ("id", T.LongType()),
    ("dow", T.StringType()),
    ("event_date", T.DateType()),
    ("event_time", T.StringType()),
    ("policy", T.StringType()),
    ("protocol", T.StringType()),
    ("source", T.StringType()),
    ("dpt", T.IntegerType()),
    ("do_not_fragment", T.BooleanType()),
    ("hostname", T.StringType()),
    ("batch_id", T.StringType()),
)

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]

# Lines set aside by the parser, with the first check they fail.
REJECTS = _schema(
    ("delivery_id", T.LongType()),
    ("line_no", T.LongType()),
    ("batch_id", T.StringType()),
    ("dow", T.StringType()),
    ("odate", T.StringType()),
    ("message", T.StringType()),
    ("extra", T.StringType()),
    ("reject_reason", T.StringType()),
)

REJECT_COLUMNS = [f.name for f in REJECTS.fields]

# Packets per day with one value of a field: dpt, hostname or policy, as text.
DAILY_COUNTS = _schema(
    ("event_date", T.DateType()),
    ("field", T.StringType()),
    ("value", T.StringType()),
    ("hits", T.LongType()),
    ("batch_id", T.StringType()),
)

# A mergeable sketch of an export's distinct sources.
SOURCE_SKETCHES = _schema(
    ("sketch", T.BinaryType()),
    ("batch_id", T.StringType()),
)

# One row of a saved chart report.
REPORT_ROWS = _schema(
    ("report", T.StringType()),
    ("period", T.StringType()),
    ("label", T.StringType()),
    ("hits", T.LongType()),
)

# Batch id given to rows imported from the older job's packet history.
LEGACY_BATCH = "legacy"

# The firewall's default drop rule, left out of the historical policy report.
DEFAULT_POLICY = "WAN_LOCAL-default-D"
