"""File validation and ingest.

Every listed file is judged as a whole, the way the archive's producers deliver it:

* ``empty_or_missing`` - no lines were delivered for the path;
* ``wrong_width``      - the first line fails the layout's width gate (T1 exactly 34 characters,
  T2 exactly 40, T3 at least 46; pressure layouts have no gate);
* ``malformed``        - at least one line breaks the layout's decoding rules;
* ``loaded``           - everything else.  Loaded files contribute every line; others nothing.

The plan joins the lines to their listing on ``path``, judges them and aggregates per path (partial
aggregation, so a huge file costs nothing extra).  A second pass reads the lines of loaded files only
and casts their values, which are known to be well formed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.decode import decode_mixed, decode_sound
from almanac.operators.layouts import (
    PRESSURE_LAYOUTS,
    TEMPERATURE_LAYOUTS,
    Layout,
    merged_columns,
)
from almanac.operators.listings import latest_listings, layout_kind
from almanac.sources.archive import Archive
from almanac.sources.storage import fresh_dir

# Session setting: "true" deals lines out to all tasks before they are decoded, in blocks, so that a huge file is shared
# too.  It helps where the line tables are stored as a few large row groups, each of which only one task can read.
SPREAD_LINES = "spark.almanac.spreadLines"
LINE_BLOCK = 65_536

# What decoded lines have beside their layout's columns.
KEPT = ("path", "line_no", "value", "width", "layout", "station_id", "series", "received_at", "first_received_at")

STATUSES = ("empty_or_missing", "wrong_width", "malformed", "loaded")
KINDS = ("temperature", "pressure")
_LAYOUTS = {"temperature": TEMPERATURE_LAYOUTS, "pressure": PRESSURE_LAYOUTS}


def gate_passes(layout_col, first_length, layouts) -> F.Column:
    """True when a file's first-line length passes its layout's width gate (no gate: true)."""
    expr = None
    for lay in layouts:
        if lay.gate is None:
            ok = F.lit(True)
        elif lay.gate.kind == "exact":
            ok = first_length == F.lit(lay.gate.width)
        else:
            ok = first_length >= F.lit(lay.gate.width)
        expr = F.when(layout_col == lay.name, ok) if expr is None else expr.when(layout_col == lay.name, ok)
    return F.coalesce(expr.otherwise(F.lit(True)), F.lit(False))


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each file (smallest ``line_no``) and its length in characters."""
    return (
        lines.groupBy("path")
        .agg(F.min_by("value", "line_no").alias("first_line"))
        .select("path", "first_line", F.length("first_line").alias("length"))
    )


def listed_lines(listings: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the paths whose authoritative layout is of ``kind``, tagged with their listing."""
    wanted = listings.filter(layout_kind(F.col("layout")) == kind)
    return lines.join(wanted, "path")


@dataclass
class Ingest:
    """Validation and decoding of every listed file of one kind ('temperature' or 'pressure')."""

    archive: Archive
    kind: str
    layouts: tuple[Layout, ...] | None = None
    listings_df: DataFrame | None = None
    # The least and greatest path to read, where the caller knows them: the scan skips row groups beyond them.
    path_range: tuple[str | None, str | None] | None = None
    # Values as text instead of typed columns, under the laxer rules of ``decode_mixed``.
    as_text: bool = False

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}")
        if self.layouts is None:
            self.layouts = _LAYOUTS[self.kind]

    @cached_property
    def listings(self) -> DataFrame:
        """Authoritative listing per path, all kinds."""
        if self.listings_df is not None:
            return self.listings_df
        return latest_listings(self.archive.manifest)

    @cached_property
    def kind_listings(self) -> DataFrame:
        return self.listings.filter(layout_kind(F.col("layout")) == self.kind)

    @cached_property
    def lines(self) -> DataFrame:
        """path, line_no, value, its width, plus the listing's layout, station_id, series, received_at."""
        return self._lines_of(self.listings)

    def _lines_of(self, listings: DataFrame) -> DataFrame:
        lines = self.archive.lines(self.kind)
        if self.path_range is not None:
            lines = lines.filter(F.col("path").between(*map(F.lit, self.path_range)))
        if self.archive.spark.conf.get(SPREAD_LINES, "false") == "true":
            lines = lines.repartition("path", F.floor(F.col("line_no") / LINE_BLOCK))
        return listed_lines(listings, lines.withColumn("width", F.length("value")), self.kind)

    @cached_property
    def decoded(self) -> DataFrame:
        """Every listed line decoded under its file's layout, with ``malformed`` and ``problem``."""
        return decode_mixed(self.lines, self.layouts, merged_columns(self.layouts), keep=KEPT, as_text=self.as_text)

    @cached_property
    def validated(self) -> DataFrame:
        """Every listed line with only its ``malformed`` verdict (no values are converted)."""
        return decode_mixed(self.lines, self.layouts, [], keep=["path", "line_no", "width"], with_problem=False, as_text=self.as_text)

    @cached_property
    def report(self) -> DataFrame:
        """One row per listed path of this kind: path, layout, status, lines, bad_lines."""
        return self.report_of(self.validated)

    def report_of(self, checked: DataFrame) -> DataFrame:
        """The file report computed from ``checked`` lines (path, line_no, width, malformed).

        Jobs that have written the decoded lines pass them here instead of validating the raw lines again.
        """
        stats = checked.groupBy("path").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("malformed")).alias("bad_lines"),
            # Only the first line's length matters; a fixed-width buffer keeps this a hash aggregate.
            F.min_by("width", "line_no").alias("first_length"),
        )
        joined = self.kind_listings.select("path", "layout").join(stats, "path", "left")
        lines = F.coalesce(F.col("lines"), F.lit(0))
        gate_ok = gate_passes(F.col("layout"), F.col("first_length"), self.layouts)
        status = (
            F.when(lines == 0, F.lit("empty_or_missing"))
            .when(~gate_ok, F.lit("wrong_width"))
            .when(F.col("bad_lines") > 0, F.lit("malformed"))
            .otherwise(F.lit("loaded"))
        )
        return joined.select(
            "path",
            "layout",
            status.alias("status"),
            lines.cast("bigint").alias("lines"),
            F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
        )

    def paths_with_status(self, *statuses: str) -> DataFrame:
        return self.report.filter(F.col("status").isin(*statuses)).select("path")

    @cached_property
    def loaded(self) -> DataFrame:
        """Decoded lines of loaded files (every line, repeats kept).

        The report has found all these lines well formed, so they are decoded without being judged again.
        """
        lines = self._lines_of(self.listings.join(self.paths_with_status("loaded"), "path", "left_semi"))
        if self.as_text:
            return decode_mixed(lines, self.layouts, merged_columns(self.layouts), keep=KEPT, as_text=True)
        return decode_sound(lines, self.layouts, merged_columns(self.layouts), keep=KEPT)

    def loaded_of(self, lay: Layout) -> DataFrame:
        """Decoded lines of loaded files of one layout, with that layout's columns."""
        only = self.listings.filter(F.col("layout") == lay.name)
        return Ingest(self.archive, self.kind, self.layouts, only).loaded

    def settled(self, report: str) -> DataFrame:
        """Writes the file report to ``report`` and returns the decoded lines of loaded files.

        For jobs that publish: every line is read and decoded once and written, by layout, to the session's shared
        folder.  The report and all datasets come from there, and so does the repeated work of a lost executor.
        """
        spark = self.archive.spark
        columns = ["path", "line_no", "width", "layout", *merged_columns(self.layouts), "malformed"]
        target = fresh_dir(spark, f"decoded-{self.kind}")
        self.decoded.select(*columns).write.partitionBy("layout").parquet(target)
        decoded = spark.read.schema(self.decoded.select(*columns).schema).parquet(target)
        self.report_of(decoded).write.mode("overwrite").parquet(report)
        loaded = spark.read.parquet(report).filter(F.col("status") == "loaded").select("path")
        return decoded.join(loaded, "path", "left_semi")


def ingest_report(archive: Archive) -> DataFrame:
    """Report over every listed file of both kinds."""
    listings = latest_listings(archive.manifest)
    parts = [Ingest(archive, kind, listings_df=listings).report for kind in KINDS]
    report = parts[0].unionByName(parts[1])
    # Listed paths with a layout of neither kind have no lines to read.
    other = listings.filter(layout_kind(F.col("layout")).isNull()).select(
        "path", "layout", F.lit("empty_or_missing").alias("status"),
        F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("bad_lines"))
    return report.unionByName(other)
