"""Landing-folder lines: which files are read and how their lines are numbered.

A landing folder holds the monthly JSON feed files. Only top-level files whose
names end in ``.json`` (case-sensitive) are trip files; ``.JSON``, ``.txt``
and anything in a subfolder is skipped, while a second copy of a file under
another name is read like any other file.

Two entry forms give the same ``(source_file, line_no, line)`` frame:

* :func:`read_trip_files` reads a real folder with Spark's text source and
  numbers lines without moving them through one task;
* :func:`select_trip_files` applies the same file rule to an already landed
  table of lines (for example an upload log of the folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small, materialize
from ridership.sources.hidden import hidden_files, read_hidden_lines

# Largest number of file splits whose offsets are broadcast to the line readers.
MAX_BROADCAST_SPLITS = 2_000_000

def is_trip_file(name: F.Column) -> F.Column:
    """True for top-level names ending in '.json' exactly (case-sensitive)."""
    return name.endswith(".json") & ~name.contains("/")


def select_trip_files(lines: DataFrame) -> DataFrame:
    """Keep the lines of trip files from a table of landed lines."""
    return lines.where(is_trip_file(F.col("source_file"))).select(
        "source_file", F.col("line_no").cast("bigint").alias("line_no"), "line"
    )


def raw_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the folder's top-level ``*.json`` files with their file split.

    Lines keep their text: only '\\n' ends a line, so a trailing carriage
    return or a byte-order mark stays part of the text.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", "false")
        .text(folder)
    )
    lines = file_split_lines(raw)
    # Spark's own file sources pass over names that start with '_' or '.'.
    hidden = hidden_files(spark, folder, ".json")
    return lines.unionByName(read_hidden_lines(spark, hidden)) if hidden else lines


def file_split_lines(raw: DataFrame) -> DataFrame:
    """Name each text row's file and split, and give it a position in the split.

    Works on batch and streaming text reads alike: the columns come from the
    file source's ``_metadata`` and are stateless.
    """
    # The file name is URL-encoded in the metadata; '+' is literal there.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        name.alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def place_lines(split_lines: DataFrame) -> DataFrame:
    """Lines with their place for a number: the file split they are in and their row in the order of reading."""
    place = F.struct("block_start", F.monotonically_increasing_id().alias("row"))
    return split_lines.select("source_file", place.alias("line_no"), "line")


def number_placed(rows: DataFrame, among: DataFrame | None = None, name: str = "line-blocks") -> DataFrame:
    """Turn the places of :func:`place_lines` into 1-based line numbers within each file.

    A file split is read in order by one task, so a line's number is the
    count of lines in the file's earlier splits plus its position in its own
    split. Only one row per split is aggregated and shuffled; the lines stay
    where they were read. ``among`` holds all lines if ``rows`` are some of them.
    """
    start, row = F.col("line_no.block_start"), F.col("line_no.row")
    blocks = (rows if among is None else among).groupBy("source_file", start.alias("block_start")).agg(
        F.min(row).alias("first_row"), F.count(F.lit(1)).alias("n_lines")
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))
    blocks = blocks.select("source_file", "block_start", (offset - F.col("first_row") + 1).alias("shift"))
    # One row per file split: written once, then joined back, broadcast behind a
    # row-count check (a split table beyond the bound falls back to a shuffle join).
    blocks = broadcast_if_small(materialize(blocks, name), MAX_BROADCAST_SPLITS)
    numbered = rows.withColumn("block_start", start).join(blocks, ["source_file", "block_start"])
    return numbered.withColumn("line_no", row + F.col("shift")).select(*rows.columns)


def number_lines(split_lines: DataFrame) -> DataFrame:
    """Give every line its number. Counting them scans the text once more; see :func:`number_placed`."""
    return number_placed(place_lines(split_lines))


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every trip file of a landing folder as ``(source_file, line_no, line)``.

    Blank lines are kept; an empty folder gives no rows.
    """
    raw = raw_file_lines(spark, folder)
    return number_lines(raw)
