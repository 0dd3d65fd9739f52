"""The ten chart reports: five for the newest export and five for all history.

Each report is saved as its own table of ``report, period, label, hits``
rows, where ``label`` is the report's key as text and ``period`` names what
the chart covers: the export's period label for the first five, and
``START - END`` from the activity's date range for the historical five.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens.operators import reports
from fwlens.operators.summaries import counted_values
from fwlens.schemas import DEFAULT_POLICY
from fwlens.sources.store import Store, write_table

LATEST_REPORTS = ["top_ports", "top_hostnames", "fw_policy_usage", "top_countries", "no_countries"]
HISTORICAL_REPORTS = [f"{name}_historical" for name in ["top_countries", "no_countries", "top_ports", "top_hostnames", "fw_policy_usage"]]
REPORT_NAMES = LATEST_REPORTS + HISTORICAL_REPORTS


def period_label(export_name: Column) -> Column:
    """Display label of an export: its file name up to the first dot."""
    return F.substring_index(export_name, ".", 1)


@dataclass
class ReportInputs:
    """What the reports are computed from."""

    latest_packets: DataFrame  # packets of the newest export
    latest_name: str | None  # that export's name
    activity: DataFrame  # all stored activity
    lookup: DataFrame  # the lookup table
    counts: DataFrame | None = None  # daily counts of all activity, which the historical reports then use
    top_k: int = 15
    hist_countries_k: int = 30
    default_policy: str = DEFAULT_POLICY

    def history(self, field: str) -> DataFrame:
        """All activity with at least ``event_date`` and ``field``, as packets or as counts of them."""
        return self.activity if self.counts is None else counted_values(self.counts, field)


def report_frames(inp: ReportInputs) -> dict[str, tuple[DataFrame, str]]:
    """Each report by name, with the name of its key column."""
    p, lk = inp.latest_packets, inp.lookup
    return {
        "top_ports": (reports.top_ports(p, inp.top_k), "dpt"),
        "top_hostnames": (reports.top_hostnames(p, inp.top_k), "hostname"),
        "fw_policy_usage": (reports.policy_usage(p), "policy"),
        "top_countries": (reports.top_countries(p, lk, inp.top_k), "country"),
        "no_countries": (reports.unresolved_countries(p, lk), "country"),
        "top_countries_historical": (reports.hist_top_countries(lk, inp.hist_countries_k), "country"),
        "no_countries_historical": (reports.hist_unresolved_countries(lk), "country"),
        "top_ports_historical": (reports.top_ports(inp.history("dpt"), inp.top_k), "dpt"),
        "top_hostnames_historical": (reports.hist_top_hostnames(inp.history("hostname"), inp.top_k), "hostname"),
        "fw_policy_usage_historical": (reports.hist_policy_usage(inp.history("policy"), inp.default_policy), "policy"),
    }


def historical_period(activity: DataFrame) -> str | None:
    """``START - END`` of all activity (one aggregated row), or None without activity."""
    row = reports.hist_date_range(activity).first()
    if row is None or row["start_date"] is None:
        return None
    return f"{row['start_date']:%Y-%m-%d} - {row['end_date']:%Y-%m-%d}"


def report_rows(name: str, frame: DataFrame, key: str, period: str | None) -> DataFrame:
    return frame.select(
        F.lit(name).alias("report"),
        F.lit(period).cast("string").alias("period"),
        F.col(key).cast("string").alias("label"),
        F.col("hits").cast("long").alias("hits"),
    )


def all_report_rows(inp: ReportInputs) -> dict[str, DataFrame]:
    """Every report as saved rows, by report name."""
    latest_period = None
    if inp.latest_name is not None:
        latest_period = inp.latest_name.split(".", 1)[0]
    hist_period = historical_period(inp.history("policy"))
    out = {}
    for name, (frame, key) in report_frames(inp).items():
        period = latest_period if name in LATEST_REPORTS else hist_period
        out[name] = report_rows(name, frame, key, period)
    return out


def save_reports(store: Store, inp: ReportInputs) -> DataFrame:
    """Write one table per report under the store and return all rows read back."""
    for name, rows in all_report_rows(inp).items():
        write_table(rows, store.report_path(name))
    return store.read_reports(REPORT_NAMES)
