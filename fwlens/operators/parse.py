"""Parse export lines into typed packet rows.

Every chosen line gets exactly one outcome:

* ``blank`` - empty or white space only; skipped, counted by line accounting;
* a reject reason - the first failing check, in this order: ``bad_csv`` (not
  exactly three CSV fields), ``bad_date``, ``bad_time``, ``no_policy``,
  ``no_source``;
* ``ipv6`` - accepted, but the source is an IPv6 address, so it is dropped;
* ``packet`` - a row of the activity table.

The whole parse is one narrow projection; the only shuffle removes the
collector's duplicate copies on ``(delivery_id, line_no)``, and it runs on
the already-narrowed rows (raw text is kept only for rejected lines). Where
the keys of the copies are known, only these few lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens import schemas
from fwlens.functions import clock, packet
from fwlens.functions.text import strip_ws
from fwlens.sources.exports import LINE_KEY, ChosenExport, chosen_lines, with_fields

REJECT_REASONS = ["bad_csv", "bad_date", "bad_time", "no_policy", "no_source"]
OUTCOMES = ["blank", *REJECT_REASONS, "ipv6", "packet"]

REJECT_FIELDS = ["batch_id", "raw_dow", "odate", "message", "extra"]

PARSED_COLUMNS = [
    "event_date", "event_time", "policy", "protocol", "source", "dpt",
    "do_not_fragment", "hostname",
]


def _cut_message(df: DataFrame) -> DataFrame:
    """Stage the short pieces that the fields are read from, so the long message is searched once for each."""
    message = F.col("message")
    pieces = df.select(
        "*",
        strip_ws(F.col("odate")).alias("_month_day"),
        clock.year_and_clock(message).alias("_opening"),
        packet.source_and_name(message).alias("_after_src"),
    )
    return pieces.select(
        "*",
        clock.year_text(F.col("_opening")).alias("_year"),
        clock.clock_text(F.col("_opening")).alias("_clock"),
    )


def _field_columns() -> dict[str, Column]:
    message = F.col("message")
    return {
        "event_date": clock.date_from(F.col("_month_day"), F.col("_year")),
        "event_time": clock.time_from_clock(F.col("_clock")),
        "policy": packet.policy(message),
        "protocol": packet.protocol(message),
        "source": packet.source_after(F.col("_after_src")),
        "dpt": packet.dest_port(message),
        "do_not_fragment": packet.dont_fragment(message),
        "hostname": packet.hostname_after(F.col("_after_src")),
    }


_STAGED = ["_month_day", "_opening", "_year", "_clock", "_after_src"]


def with_parsed_fields(fielded: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add packet fields (default: all), parsed from ``odate`` and ``message`` (field 3)."""
    cols = _field_columns()
    wanted = names or PARSED_COLUMNS
    staged = _cut_message(fielded)
    return staged.select("*", *[cols[n].alias(n) for n in wanted]).drop(*_STAGED)


def outcome() -> Column:
    """The first failing check of a parsed line, or ``ipv6`` / ``packet``."""
    return (
        F.when(F.col("blank"), "blank")
        .when(F.col("n_fields") != 3, "bad_csv")
        .when(F.col("event_date").isNull(), "bad_date")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("policy").isNull(), "no_policy")
        .when(F.col("source").isNull(), "no_source")
        .when(packet.is_ipv6(F.col("source")), "ipv6")
        .otherwise("packet")
    )


def repeated_keys(lines: DataFrame) -> DataFrame:
    """Line keys that more than one row of ``lines`` has."""
    return lines.groupBy(*LINE_KEY).agg(F.count("*").alias("copies")).where("copies > 1").select(*LINE_KEY)


def classify(chosen: DataFrame, columns: Sequence[str] | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Every line of ``chosen`` once, with its ``outcome`` and parsed fields.

    ``chosen`` has ``delivery_id, line_no, line`` and ``export_name``.
    Columns: ``delivery_id, line_no, outcome, id, batch_id`` and the activity
    fields (``dow`` trimmed), plus the raw ``raw_dow, odate, message, extra``
    for rejected lines only (NULL otherwise, to keep the shuffle narrow).
    ``columns`` names those that the caller needs besides the line key,
    ``outcome`` and ``id``; no others are shuffled. ``id`` is the line number:
    unique within an export, because an export's rows all come from one
    delivery, and stable across reruns and retries.

    The parsed values leave the parse through a single generator
    (``inline`` of a one-element array). Catalyst pushes filters through
    projections by substituting expressions, which would re-evaluate the
    regular expressions inside every pushed filter; a filter on a generator
    output stops above the generator, so each line is parsed exactly once
    whatever the consumer selects.

    The collector's copies of a line share ``(delivery_id, line_no)`` and
    text, so they parse to identical rows; ``distinct`` removes them with a
    hash aggregation whose map-side half already drops the copies within
    each task, however many copies one line has. With ``repeated``, the stored
    :func:`repeated_keys` of the lines, all others skip this. That pays for
    jobs that need all columns.
    """
    rejected = F.col("outcome").isin(*REJECT_REASONS)
    values = {
        "batch_id": F.col("export_name"),
        "dow": strip_ws(F.col("dow")),
        **{name: F.col(name) for name in PARSED_COLUMNS},
        "raw_dow": F.when(rejected, F.col("dow")),
        **{name: F.when(rejected, F.col(name)) for name in ("odate", "message", "extra")},
    }
    wanted = [name for name in values if columns is None or name in columns]
    row = F.struct("outcome", *[values[name].alias(name) for name in wanted])

    def parsed(lines: DataFrame) -> DataFrame:
        fields = with_parsed_fields(with_fields(lines)).withColumn("outcome", outcome())
        return fields.select(*LINE_KEY, F.inline(F.array(row)))

    if repeated is None:
        once = parsed(chosen).distinct()
    else:
        keys = repeated.toDF("of_delivery", "of_line")
        is_copy = F.col("delivery_id").eqNullSafe(F.col("of_delivery")) & F.col("line_no").eqNullSafe(F.col("of_line"))
        once = parsed(chosen.join(keys, is_copy, "left_anti")).unionByName(
            parsed(chosen.join(keys, is_copy, "left_semi")).distinct()
        )
    return once.select(*LINE_KEY, "outcome", F.col("line_no").alias("id"), *wanted)


def classify_lines(
    lines: DataFrame,
    manifest: DataFrame,
    only: ChosenExport | None = None,
    deliveries: DataFrame | None = None,
    columns: Sequence[str] | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """:func:`classify` over the lines of each export's latest delivery (see :func:`chosen_lines`)."""
    return classify(chosen_lines(lines, manifest, only, deliveries), columns, repeated)


def packets_of(classified: DataFrame) -> DataFrame:
    """Packet rows in the activity schema, as far as ``classified`` has its columns."""
    present = [c for c in schemas.ACTIVITY_COLUMNS if c in classified.columns]
    return classified.where(F.col("outcome") == "packet").select(*present)


def packets_with_keys(classified: DataFrame) -> DataFrame:
    """Packet rows like :func:`packets_of` plus the line key they came from."""
    present = [c for c in schemas.ACTIVITY_COLUMNS if c in classified.columns]
    return classified.where(F.col("outcome") == "packet").select(*LINE_KEY, *present)


def rejects_of(classified: DataFrame) -> DataFrame:
    """Rejected lines with their raw fields and first failing check."""
    return classified.where(F.col("outcome").isin(*REJECT_REASONS)).select(
        *LINE_KEY,
        "batch_id",
        F.col("raw_dow").alias("dow"),
        "odate",
        "message",
        "extra",
        F.col("outcome").alias("reject_reason"),
    )


def ipv6_of(classified: DataFrame) -> DataFrame:
    """Accepted lines dropped because their source is an IPv6 address."""
    return classified.where(F.col("outcome") == "ipv6").select(*LINE_KEY, "batch_id", "source")


def parse_exports(lines: DataFrame, manifest: DataFrame, only: ChosenExport | None = None) -> DataFrame:
    """Typed packet rows of every export's latest delivery (or of ``only``)."""
    return packets_of(classify_lines(lines, manifest, only))


def row_ids(classified: DataFrame) -> DataFrame:
    """The activity key of every packet next to the line it came from."""
    return classified.where(F.col("outcome") == "packet").select(
        "batch_id", *LINE_KEY, "id"
    )


def line_accounting(classified: DataFrame, latest: DataFrame) -> DataFrame:
    """Per export: blank and other lines, rejects by reason, IPv6 drops and packets.

    ``latest`` is :func:`fwlens.sources.exports.latest_deliveries`; exports
    whose latest delivery has no lines still get a row of zeros.
    """
    counts = classified.groupBy("batch_id").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    zero = F.lit(0).cast("long")
    joined = latest.select(F.col("export_name").alias("batch_id"), "delivery_id").join(
        counts, "batch_id", "left"
    )
    filled = {o: F.coalesce(F.col(o), zero).cast("long") for o in OUTCOMES}
    lines_total = sum((filled[o] for o in OUTCOMES if o != "blank"), zero)
    return joined.select(
        "batch_id",
        "delivery_id",
        filled["blank"].alias("blank_lines"),
        lines_total.alias("lines"),
        *[filled[o].alias(o) for o in REJECT_REASONS],
        filled["ipv6"].alias("ipv6"),
        filled["packet"].alias("packets"),
    )


def field_view(scanned: DataFrame, *names: str) -> DataFrame:
    """Selected parsed fields for every scanned line with at least three fields."""
    with_three = scanned.where(F.col("n_fields") >= 3)
    return with_parsed_fields(with_three, list(names)).select(*LINE_KEY, *names)
