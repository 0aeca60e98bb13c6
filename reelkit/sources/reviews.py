"""Review JSON readers and writers.

Reviews come as JSON Lines (one object per line; splittable, the default) or as
one JSON array per file, on one line or pretty-printed; ``json_arrays`` cuts
such files into records, so they are read by many tasks as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators.reviews import NORMALISED_SCHEMA
from reelkit.sources import json_arrays

# The six fields a rating model reads from normalised reviews.
TYPED_REVIEW_SCHEMA = (
    "review_id int, reviewer int, movie string, rating int, review_summary string, helpful string"
)


def _paths(paths: str | list[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_review_lines(spark: SparkSession, paths: str | list[str], schema: str | None = None) -> DataFrame:
    """JSON Lines reviews from files, folders or patterns; schema inferred unless given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(_paths(paths))


def read_review_arrays(spark: SparkSession, paths: str | list[str], schema: str | None = None) -> DataFrame:
    """Reviews stored as one JSON array per file, one row per element; a large file is read by many tasks.

    The records are first written as JSON Lines to a work folder. Files that do not hold an array are refused, since
    a reader that takes each file as one value would return only the first record of a JSON Lines file.
    """
    return read_review_lines(spark, json_arrays.to_lines(spark, _paths(paths)), schema)


def read_review_parts(spark: SparkSession, paths: str | list[str], schema: str | None = None) -> DataFrame:
    """JSON Lines reviews from several crawl files at once, with ``file`` = the name of the one a row came from.

    A crawl file that Spark wrote is a folder of part files, such as ``part-01.json`` or
    ``source_file=part-01.json``; its rows carry the crawl file's name, not the part's.
    """
    df = read_review_lines(spark, paths, schema)
    name = F.regexp_extract("_metadata.file_path", r"([^/=]+?)(/part-[^/]*-[^/]*-[^/]*)?$", 1)
    return df.select(name.alias("file"), *df.columns)


def read_typed_reviews(spark: SparkSession, paths: str | list[str], schema: str = TYPED_REVIEW_SCHEMA) -> DataFrame:
    """Normalised reviews with a declared schema; a value that does not fit its type reads as null."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(_paths(paths))


def write_reviews(df: DataFrame, path: str) -> None:
    """Write reviews as JSON Lines, replacing whatever the folder held, nulls written explicitly."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_normalized(spark: SparkSession, path: str) -> DataFrame:
    """Read normalised reviews back with their declared eight-field schema."""
    return spark.read.schema(NORMALISED_SCHEMA).json(path)
