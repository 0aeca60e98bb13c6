"""Names that are probably spellings of one thing, found without comparing all pairs.

Two names match if their folded forms hold the same digits in the same order and differ by at most a tenth of the
longer form's length in single-character edits. Their letters alone then differ by no more edits. If the letters of the
longer form are cut into one more piece than edits are allowed, at least one piece stays whole and stands in the other
form at most that many places away. So each name is filed under its own pieces and looked up under its parts of the
right length and place; every match is found. Pieces hold letters only, since a year at the end is shared by many names.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for so many characters.
CHARACTERS_PER_EDIT = 10


def fold(name: str) -> str:
    """Lower case, composed characters, single spaces inside and none at the ends."""
    return " ".join(unicodedata.normalize("NFC", name.lower()).split())


def _parts(form: str) -> tuple[str, str]:
    """The digits and the letters of a form."""
    return re.sub("[^0-9]", "", form), "".join(c for c in form if c.isalpha())


def _pieces(length: int, n: int) -> list[tuple[int, int]]:
    """(start, end) of the ``n`` pieces that so many letters are cut into."""
    return [(length * i // n, length * (i + 1) // n) for i in range(n)]


def own_keys(form: str) -> list[str]:
    """The pieces of a form's letters, marked with their number and place, the number of letters and the digits."""
    digits, letters = _parts(form)
    n = len(form) // CHARACTERS_PER_EDIT + 1
    return [f"{digits}|{n}|{len(letters)}|{i}|{letters[a:b]}" for i, (a, b) in enumerate(_pieces(len(letters), n))]


def looked_up(form: str) -> list[str]:
    """Keys of all forms, at least as long as this one, that may match it."""
    (digits, letters), keys = _parts(form), set()
    # lengths that are too far now may come near enough again where one more edit is allowed
    lengths = range(len(form), len(form) * CHARACTERS_PER_EDIT // (CHARACTERS_PER_EDIT - 1) + 1)
    for edits in {n // CHARACTERS_PER_EDIT for n in lengths if n - len(form) <= n // CHARACTERS_PER_EDIT}:
        for length in range(max(0, len(letters) - edits), len(letters) + edits + 1):
            for i, (a, b) in enumerate(_pieces(length, edits + 1)):
                for start in range(max(0, a - edits), min(a + edits, len(letters) - (b - a)) + 1):
                    # edits that move the piece, and those that the letters after it still need
                    if abs(start - a) + abs(length - len(letters) + start - a) <= edits:
                        keys.add(f"{digits}|{edits + 1}|{length}|{i}|{letters[start : start + b - a]}")
    return sorted(keys)


def spellings(df: DataFrame, item: str = "movie", user: str = "reviewer") -> DataFrame:
    """(title_a, title_b, distance, reviewers_a, reviewers_b) of each pair of names that match; a stands before b."""

    sizes = df.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("name")).agg(F.count_distinct(user).alias("n"))
    # names are small but their keys take long to make, so they are dealt out to all cores whatever their size
    sizes = sizes.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, "name")

    def side(keys_of: Callable[[str], list[str]], s: str) -> DataFrame:
        @F.pandas_udf("form string, keys array<string>")
        def keyed(names: pd.Series) -> pd.DataFrame:
            forms = [fold(n) for n in names]
            return pd.DataFrame({"form": forms, "keys": [keys_of(f) for f in forms]})

        made = sizes.select("name", "n", keyed("name").alias("k")).select("name", "n", "k.*")
        # Every name has keys. A plain explode would test for that below the grouping, and so make them for every row.
        return made.select(F.struct("name", "n", "form").alias(s), F.explode_outer("keys").alias("key"))

    met = side(own_keys, "x").join(side(looked_up, "y"), "key").where("x.name != y.name")
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()  # structs compare by name first
    edits = F.floor(F.greatest(F.length("a.form"), F.length("b.form")) / CHARACTERS_PER_EDIT)
    judged = pairs.withColumn("distance", F.levenshtein("a.form", "b.form")).where(F.col("distance") <= edits)
    return judged.select(
        F.col("a.name").alias("title_a"), F.col("b.name").alias("title_b"), F.col("distance").cast("int").alias("distance"),
        F.col("a.n").alias("reviewers_a"), F.col("b.n").alias("reviewers_b"),
    )
