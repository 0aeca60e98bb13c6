"""Review records: id coding, rating coercion, normalisation, quarantine and de-duplication.

A crawled review has string ids and a free-text rating. Normalisation codes both
ids with ``functions.hash_id``, turns the rating into an integer (missing -> 0),
drops the review body and keeps everything else. Rows whose rating text is not
an integer are not normalised; they are listed by ``quarantine`` so they can be
set aside and inspected instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.ids import DEFAULT_MODULUS, hash_id
from reelkit.functions.ratings import coerce_rating, is_valid_rating

NORMALISED_COLUMNS = [
    "review_id",
    "reviewer",
    "movie",
    "rating",
    "review_summary",
    "review_date",
    "spoiler_tag",
    "helpful",
]

NORMALISED_SCHEMA = (
    "review_id int, reviewer int, movie string, rating int, review_summary string, "
    "review_date string, spoiler_tag int, helpful string"
)

RAW_SCHEMA = (
    "review_id string, reviewer string, movie string, rating string, review_summary string, "
    "review_date string, spoiler_tag int, review_detail string, helpful string, "
    "source_file string, scraped_at timestamp"
)

RAW_COLUMNS = [f.split()[0] for f in RAW_SCHEMA.split(", ")]

QUARANTINE_COLUMNS = ["review_id", "reviewer", "movie", "rating", "source_file", "scraped_at"]


def normalize(raw: DataFrame, modulus: int = DEFAULT_MODULUS, keep: list[str] | None = None) -> DataFrame:
    """One row per raw row: coded ids, integer rating (null when malformed), no body.

    ``keep`` lists extra raw columns to carry along (for example ``source_file``).
    """
    cols = [
        hash_id("review_id", modulus).alias("review_id"),
        hash_id("reviewer", modulus).alias("reviewer"),
        F.col("movie"),
        coerce_rating("rating").alias("rating"),
        F.col("review_summary"),
        F.col("review_date"),
        F.col("spoiler_tag").cast("int").alias("spoiler_tag"),
        F.col("helpful"),
    ]
    return raw.select(*cols, *(keep or []))


def normalize_valid(raw: DataFrame, modulus: int = DEFAULT_MODULUS, keep: list[str] | None = None) -> DataFrame:
    """Normalised rows of the raw rows whose rating is missing or an integer."""
    return normalize(raw.where(is_valid_rating("rating")), modulus, keep)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose rating text is present but not an integer, with where they came from."""
    cols = [c for c in QUARANTINE_COLUMNS if c in raw.columns]
    return raw.where(~is_valid_rating("rating")).select(*cols)


def coerce_ratings(raw: DataFrame) -> DataFrame:
    """Per raw row: the rating text, its integer value (0 when missing) and whether it was valid."""
    return raw.select(
        "review_id",
        "source_file",
        "scraped_at",
        F.col("rating").alias("raw"),
        coerce_rating("rating").alias("rating"),
        is_valid_rating("rating").alias("valid"),
    )


def id_codes(raw: DataFrame, fields: tuple[str, ...] = ("review_id", "reviewer"), modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """One row per distinct (field, value) with its numeric code."""
    parts = [
        raw.select(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")).where(F.col("value").isNotNull())
        for f in fields
    ]
    values = reduce(DataFrame.unionByName, parts).distinct()
    return values.withColumn("code", hash_id("value", modulus))


def id_collisions(codes: DataFrame) -> DataFrame:
    """(field, code) pairs shared by two or more distinct values, with those values ascending."""
    return (
        codes.groupBy("field", "code")
        .agg(F.count(F.lit(1)).alias("n_values"), F.array_sort(F.collect_list("value")).alias("values"))
        .where(F.col("n_values") >= 2)
        .select("field", "code", F.col("n_values").cast("long"), "values")
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal to nulls."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: str = "review_id", version: str = "scraped_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    ``max_by`` is a plain aggregate, so each task pre-reduces its rows before the
    shuffle and a key fetched many times never gathers all its copies in one task.
    """
    others = [c for c in df.columns]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return picked.select("_row.*")


def merge_latest(table: DataFrame | None, updates: DataFrame, key: str = "review_id", version: str = "scraped_at") -> DataFrame:
    """Upsert ``updates`` into ``table`` keeping the later version of each key.

    The result does not depend on batch order or on merging a batch twice.
    """
    rows = updates if table is None else table.unionByName(updates)
    return latest_per_key(rows, key, version)


def combine_parts(parts: list[DataFrame]) -> DataFrame:
    """Stack parts matched by column name, repeats kept; column order of the first part."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def join_parts(parts: list[DataFrame], on: list[str]) -> DataFrame:
    """Inner equi-join of all parts on every column of ``on`` (nulls never match, repeats multiply)."""
    keyed = [p.select(*on) for p in parts]
    return reduce(lambda a, b: a.join(b, on, "inner"), keyed).select(*on)
