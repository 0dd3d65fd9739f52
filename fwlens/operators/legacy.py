"""Import the packet history of the older single-machine job.

That job cut fields by fixed string offsets, which left artifacts: protocol
texts with a trailing space, or with the rest of the line for portless
protocols (``47 LEN=40 TOS=0x00 ``); host names with a trailing space and a
lone space for a blank name; and, for packets without a port, the last two
digits of the year stored as the port. The import undoes what can be undone
and keeps everything else as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwlens import schemas
from fwlens.functions.text import empty_to_null, strip_ws


def import_legacy_activity(history: DataFrame, batch_id: str = schemas.LEGACY_BATCH) -> DataFrame:
    """The stored history in the activity schema under one ``batch_id``.

    * ``protocol``: first white-space-delimited token; NULL when NULL or blank.
    * ``hostname``: trimmed of white space (a lone space becomes ``''``).
    * ``dpt``: NULL when the protocol is neither TCP nor UDP and the stored
      port equals the event year modulo 100, the old stand-in for "no port".

    Rows of days that were loaded twice stay; every row is kept.
    """
    proto = empty_to_null(F.regexp_extract(F.col("protocol"), r"^\s*(\S*)", 1))
    cleaned = history.withColumn("protocol", proto)
    has_port_protocol = F.upper(F.col("protocol")).isin("TCP", "UDP")
    year_stand_in = F.col("dpt") == (F.year("event_date") % 100)
    portless = F.coalesce(~has_port_protocol, F.lit(True)) & F.coalesce(year_stand_in, F.lit(False))
    return cleaned.select(
        "id",
        "dow",
        "event_date",
        "event_time",
        "policy",
        "protocol",
        "source",
        F.when(portless, F.lit(None).cast("int")).otherwise(F.col("dpt")).alias("dpt"),
        "do_not_fragment",
        strip_ws(F.col("hostname")).alias("hostname"),
        F.lit(batch_id).alias("batch_id"),
    )


def all_activity(legacy: DataFrame, packets: DataFrame) -> DataFrame:
    """Legacy history plus parsed export packets, in the activity schema."""
    cols = schemas.ACTIVITY_COLUMNS
    return legacy.select(*cols).unionByName(packets.select(*cols))


def mark_repeated_loads(history: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """The stored history with ``repeated``: whether the row belongs to a second load of the same day.

    A load is a longest run of consecutive ids with one ``event_date``. It is
    repeated if an earlier load of that date holds the same rows, each
    equally often, apart from their ids. Equal rows within a load are real
    packets.

    Runs are found within blocks of ids, so no task sorts a whole day, and
    joined across blocks from one row per run. Loads are compared by their
    number of rows and the sums of two 64-bit hashes of every row.
    """
    block = Window.partitionBy("event_date", "block").orderBy("id")
    rows = history.withColumn("block", F.floor(F.col("id") / F.lit(block_rows))).withColumn(
        "run", F.col("id") - F.row_number().over(block)
    )
    content = []
    for c in history.columns:
        if c != "id":
            content += [F.col(c), F.col(c).isNull()]  # a hash skips NULLs, so their places are hashed too

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)"))

    runs = rows.groupBy("event_date", "block", "run").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count("*").alias("n"), total(1).alias("h1"), total(2).alias("h2"),
    )
    by_id = Window.partitionBy("event_date").orderBy("first_id")
    starts = F.coalesce(F.col("first_id") != F.lag("last_id").over(by_id) + 1, F.lit(True))
    pieces = runs.withColumn("starts", starts.cast("int")).withColumn("load", F.sum("starts").over(by_id))
    loads = pieces.groupBy("event_date", "load").agg(
        F.min("first_id").alias("first_id"), *[F.sum(c).alias(c) for c in ("n", "h1", "h2")]
    )
    same = Window.partitionBy("event_date", "n", "h1", "h2").orderBy("first_id")
    repeats = loads.withColumn("copy", F.row_number().over(same)).where(F.col("copy") > 1)
    repeated_runs = pieces.join(repeats.select("event_date", "load"), ["event_date", "load"], "left_semi").select(
        "event_date", "block", "run", F.lit(True).alias("repeated")
    )
    marked = rows.join(repeated_runs, ["event_date", "block", "run"], "left")
    return marked.select(*history.columns, F.coalesce("repeated", F.lit(False)).alias("repeated"))
