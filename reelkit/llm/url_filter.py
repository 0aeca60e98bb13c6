"""Allow or block URLs: explicit rules first, boosted trees on lexical features for the rest.

URLs that a rule covers are labelled examples. Gradient-boosted trees learn from them how allowed and
blocked URLs look (length, depth, share of digits, character entropy, number of parameters, and how
often URLs with the same host suffix are blocked) and judge the URLs that no rule covers.

Nulls and odd rows: a null URL, or one without ``://``, has an empty host and path, fits no rule and is
judged by its features. Repeated rows are judged alike. Without labelled URLs everything else is
allowed; if all labels agree, they decide. Added columns replace ones of the same name.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.sources.workspace import checkpoint_root

#: (verdict, host and path prefix); a host stands for itself and its subdomains, the longest rule wins.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: The trees are fitted on at most this many labelled URLs, chosen by hash.
MAX_LABELLED = 20_000
FEATURES = ["_length", "_depth", "_digits", "_entropy", "_params", "_blocked", "_seen"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    rest = F.when(F.col("url").contains("://"), F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _UPPER.lower()),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def rule_for(rules=None) -> Column:
    """The longest rule that covers ``host`` and ``path``, else null."""
    covers = []
    for _, rule in sorted(rules or RULES, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        covers.append(F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*covers)


def with_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``; suffix figures come from all labelled URLs (``_label``)."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(
        F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")),
        F.lit(0.0), lambda acc, c: acc - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9))),
    )
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    rows = pages.withColumns({
        "_length": F.length(url).cast("double"),
        "_depth": F.size(F.filter(F.split("path", "/"), lambda s: s != "")).cast("double"),
        "_digits": 1 - F.length(F.regexp_replace(url, "[0-9]", "")) / n,
        "_entropy": entropy,
        "_params": F.size(F.filter(F.split(query, "&"), lambda s: s != "")).cast("double"),
        "_suffix": F.substring_index("host", ".", -1),
    })
    figures = rows.groupBy("_suffix").agg(
        ((F.coalesce(F.sum("_label"), F.lit(0)) + 1) / (F.count("_label") + 2)).alias("_blocked"),
        F.log1p(F.count(F.lit(1))).alias("_seen"),
    )
    return rows.join(figures, "_suffix").drop("_suffix")


def judge(pages: DataFrame, rules=None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict (allow or block) to every page."""
    checkpoint_root(pages.sparkSession)
    rules = rules or RULES
    blocked = [r for v, r in rules if v == "block"]
    marked = with_parts(pages).withColumn("rule", rule_for(rules))
    marked = marked.withColumn("_label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double")))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(with_features(marked))
    examples = rows.where("_label is not null").select("_features", "_label", F.xxhash64("url").alias("_h"))
    examples = examples.orderBy("_h").limit(max_labelled).checkpoint()
    seen = sorted(r[0] for r in examples.select("_label").distinct().collect())
    if len(seen) == 2:
        trees = GBTClassifier(
            featuresCol="_features", labelCol="_label", predictionCol="_guess", maxIter=15, maxDepth=4, seed=11
        ).fit(examples)
        rows = trees.setRawPredictionCol("_raw").setProbabilityCol("_p").transform(rows)
    else:
        rows = rows.withColumn("_guess", F.lit(seen[0] if seen else 0.0))
    verdict = F.when(F.coalesce("_label", "_guess") == 1, "block").otherwise("allow")
    return rows.withColumn("verdict", verdict).drop(*FEATURES, "_label", "_features", "_guess", "_raw", "_p")
