"""Per-file dialects: delimiter and normalised header from each file's line 1.

Only line 1 of each eligible file is read here, so the dialect table has one
small row per file; it is what every data line is joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.csv import DELIMITERS, pattern_for, split_fields, unquote
from salesflow.functions.text import drop_trailing_cr, strip_ws
from salesflow.sources.landing import eligible_csv

# The six order columns every delivery is matched to, in table order.
REQUIRED_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]


def header_text(value: str = "value"):
    """Line 1 without one trailing CR and one leading byte-order mark."""
    return F.regexp_replace(drop_trailing_cr(value), r"^\x{FEFF}", "")


def without_padding(value: str, delimiter: str = "delimiter"):
    """A line without its trailing run of those of ',' and ';' that are not its file's delimiter."""
    padding = F.when(F.col(delimiter) == ",", ";").when(F.col(delimiter) == ";", ",").otherwise(",;")
    return F.rtrim(F.col(value), padding)


def file_dialects(lines: DataFrame, candidates: list[str] = DELIMITERS, repair: bool = False) -> DataFrame:
    """Dialect of every eligible file that has a line 1, with working columns.

    With ``repair``, separators that pad the end of line 1 neither decide the
    delimiter nor add columns.

    Columns: feed, source_file, header_text, delimiter, field_regex (the pattern that splits
    its lines), raw_header (fields as split, before
    trimming), header (trimmed, lower-cased), width, and ``pos_<column>``,
    the 1-based first header position of each required column (0 if absent).
    """
    heads = (
        lines.filter((F.col("line_no") == 1) & eligible_csv("source_file"))
        .select("feed", "source_file", header_text().alias("header_text"))
    )
    telling = F.rtrim(F.col("header_text"), F.lit(",;")) if repair else F.col("header_text")
    delimiter = F.coalesce(*[F.when(telling.contains(d), F.lit(d)) for d in candidates], F.lit(candidates[0]))
    with_delim = heads.withColumn("delimiter", delimiter)
    if repair:
        with_delim = with_delim.withColumn("header_text", without_padding("header_text"))
    split = with_delim.withColumn(
        "_split", F.transform(split_fields("header_text", "delimiter", candidates), unquote)
    )
    raw = split.withColumn(
        "raw_header", F.when(F.size("_split") == 0, F.array(F.lit(""))).otherwise(F.col("_split"))
    )
    out = raw.select(
        "feed", "source_file", "header_text", "delimiter", pattern_for("delimiter", candidates).alias("field_regex"), "raw_header",
        F.transform("raw_header", lambda x: F.lower(strip_ws(x))).alias("header"),
    ).withColumn("width", F.size("header"))
    return out.select(
        "*", *[F.array_position("header", c).cast("int").alias(f"pos_{c}") for c in REQUIRED_COLUMNS]
    )


def match_headers(dialects: DataFrame, most: int = 2) -> DataFrame:
    """Dialects in which misspelt header names supply the columns they are meant for.

    Names and required columns pair up by the fewest characters to insert, delete or replace, ``most`` at the most.
    Closer pairs go first, then earlier columns, then earlier names; no name supplies two columns.
    """
    def distances(column: int):
        return F.transform("header", lambda name, at: F.struct(
            F.levenshtein(name, F.lit(REQUIRED_COLUMNS[column])).alias("distance"), F.lit(column).alias("column"), (at + 1).alias("position")))

    pairs = F.flatten(F.array(*(distances(i) for i in range(len(REQUIRED_COLUMNS)))))
    close = F.array_sort(F.filter(pairs, lambda p: p["distance"] <= most))

    def take(taken, p):
        free = (F.get(taken, p["column"]) == 0) & ~F.array_contains(taken, p["position"])
        return F.when(free, F.transform(taken, lambda x, i: F.when(i == p["column"], p["position"]).otherwise(x))).otherwise(taken)

    matched = dialects.withColumn("_taken", F.aggregate(close, F.array(*[F.lit(0)] * len(REQUIRED_COLUMNS)), take))
    return matched.withColumns({f"pos_{c}": F.get("_taken", F.lit(i)) for i, c in enumerate(REQUIRED_COLUMNS)}).drop("_taken")


def detect_file_dialects(lines: DataFrame, candidates: list[str] = DELIMITERS) -> DataFrame:
    """One row per eligible file with a line 1: source_file, delimiter, header, width."""
    return file_dialects(lines, candidates).select("source_file", "delimiter", "header", "width")


def normalize_file_headers(lines: DataFrame) -> DataFrame:
    """Each header name of each file and the required column it supplies.

    A name supplies a column only at its first position in the file, so a
    later 'Price' after 'price' supplies nothing.
    """
    d = file_dialects(lines)
    exploded = d.select("source_file", "header", F.posexplode("raw_header").alias("p", "raw_name"))
    name = F.lower(strip_ws("raw_name"))
    position = (F.col("p") + 1).cast("int")
    first = F.array_position("header", name) == position
    return exploded.select(
        "source_file",
        position.alias("position"),
        "raw_name",
        name.alias("name"),
        F.when(name.isin(REQUIRED_COLUMNS) & first, name).alias("supplies"),
    )


def files_missing_columns(lines: DataFrame) -> DataFrame:
    """One row per eligible file and required column its header lacks."""
    d = file_dialects(lines)
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))
    return d.select("source_file", F.explode(missing).alias("missing_column"))


def missing_columns_text(header_col: str = "header"):
    """Names of the absent required columns joined by ',' in table order."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.array_join(F.filter(required, lambda c: ~F.array_contains(F.col(header_col), c)), ",")
