"""Labelled mail files: one header line, then ``id<TAB>label<TAB>content`` lines.

Files are parsed from a line table (file, line_no, line) so that every line
keeps its file and position; ``read_mail_files`` builds that table from text
files on any Hadoop-readable path. Parsing follows plain tab splitting with no
quoting rules: one trailing carriage return is removed, missing fields are
empty strings and fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def parse_lines(lines: DataFrame, file: str = "file", line_no: str = "line_no", line: str = "line") -> DataFrame:
    """(file, line_no, id, label, content) for every non-header line (line_no > 1)."""
    body = F.regexp_replace(F.col(line), "\\r\\z", "")
    fields = F.split(body, "\t", -1)

    def field(i: int):
        return F.coalesce(F.get(fields, i), F.lit(""))

    return lines.where(F.col(line_no) > 1).select(
        F.col(file).alias("file"),
        F.col(line_no).cast("int").alias("line_no"),
        field(0).alias("id"),
        field(1).alias("label"),
        field(2).alias("content"),
    )


def read_mail_files(spark: SparkSession, path: str) -> DataFrame:
    """A (file, line_no, line) table from tab-separated text files under ``path``.

    Files are read line by line in splits, so one very large file still spreads
    over many tasks. Lines end at a newline only (a carriage return stays in the
    line for ``parse_lines`` to remove). Each line's number comes from its split:
    Spark reads a split's lines in file order, so a line's position in its split
    plus the line counts of the file's earlier splits gives its number. The
    per-split table has one row per split, so its running sums are cheap.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return lines.join(splits, ["_path", "_block"]).select(
        "file", (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"), "line"
    )
