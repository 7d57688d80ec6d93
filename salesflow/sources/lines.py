"""Parse landed lines by their file's dialect into six text columns.

Data lines (line_no above 1) are joined to the per-file dialect table, which
is broadcast when its measured size allows; otherwise the join shuffles on
source_file and adaptive execution splits oversized files. Each line is split
once, JVM-side, and the six order fields are picked by header position, so
files with reordered, missing or extra columns all land in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.csv import DELIMITERS, split_with_pattern, unquote
from salesflow.functions.text import drop_trailing_cr, is_blank, with_computed
from salesflow.plans.joins import broadcast_if_small
from salesflow.sources.dialects import REQUIRED_COLUMNS, file_dialects, without_padding
from salesflow.sources.landing import eligible_csv


def split_lines(lines: DataFrame, dialects: DataFrame | None = None,
                candidates: list[str] = DELIMITERS, broadcast: bool = True, repair: bool = False) -> DataFrame:
    """Every data line of an eligible file with a header, split by its dialect.

    Columns: feed, source_file, line_no, value (one trailing CR removed),
    blank, overlong (more fields than the header), expected_fields and
    found_fields (their numbers), and the six required columns as text (null
    where the file has no such column or the line is short). With ``repair``,
    lines first lose the separators that pad their end; given dialects must be
    repaired ones too.
    """
    if dialects is None:
        dialects = file_dialects(lines, candidates, repair)
    side = dialects.select("source_file", "delimiter", "field_regex", "width",
                           *[f"pos_{c}" for c in REQUIRED_COLUMNS])
    if broadcast:
        side = broadcast_if_small(side)
    data = lines.filter((F.col("line_no") > 1) & eligible_csv("source_file")) \
        .select("feed", "source_file", "line_no", drop_trailing_cr("value").alias("value"))
    joined = data.join(side, "source_file")
    if repair:
        joined = joined.withColumn("value", without_padding("value"))
    with_fields = with_computed(
        joined, blank=is_blank("value"), fields=split_with_pattern("value", "delimiter", "field_regex")
    )
    raw = [
        F.when(F.col(f"pos_{c}") > 0, F.get("fields", F.col(f"pos_{c}") - 1)).alias(f"_f_{c}")
        for c in REQUIRED_COLUMNS
    ]
    picked = with_fields.select(
        "feed", "source_file", "line_no", "value", "blank",
        F.col("width").alias("expected_fields"), F.size("fields").alias("found_fields"),
        *raw,
    )
    return picked.select(
        "feed", "source_file", "line_no", "value", "blank",
        (F.col("found_fields") > F.col("expected_fields")).alias("overlong"), "expected_fields", "found_fields",
        *[unquote(F.col(f"_f_{c}")).alias(c) for c in REQUIRED_COLUMNS],
    )


def parse_order_lines(lines: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Kept data lines (not blank, not over-long) as six text columns."""
    split = split_lines(lines) if split is None else split
    return (
        split.filter(~F.col("blank") & ~F.col("overlong"))
        .select("source_file", "line_no", *REQUIRED_COLUMNS)
    )


def reject_overlong_lines(lines: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Non-blank data lines with more fields than their file's header."""
    split = split_lines(lines) if split is None else split
    return (
        split.filter(~F.col("blank") & F.col("overlong"))
        .select("source_file", "line_no", F.lit("too_many_fields").alias("reason"), "value")
    )
