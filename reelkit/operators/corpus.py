"""Text preparation over a parsed mail table (file, line_no, id, label, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions import text as T
from reelkit.sources.workspace import run_folder


def stop_word_list(stop_words: DataFrame, word: str = "word") -> list[str]:
    """The distinct stop words of a fixed word table, to be inlined into the plan."""
    distinct = stop_words.select(word).where(F.col(word).isNotNull()).distinct()
    return sorted(r[word] for r in distinct.collect())


def with_clean_content(parsed: DataFrame) -> DataFrame:
    """Replace ``content`` by its cleaned form (quotes removed, outer white space stripped)."""
    return parsed.withColumn("content", T.clean_content("content"))


def with_tokens(parsed: DataFrame) -> DataFrame:
    """Add ``tokens`` from the cleaned content."""
    return parsed.withColumn("tokens", T.tokenize(T.clean_content("content")))


def remove_stop_words(df: DataFrame, stop_words: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Drop stop words (any language, case-sensitive) from the ``tokens`` column."""
    return df.withColumn(tokens, T.remove_stop_words(tokens, stop_word_list(stop_words)))


def with_processed(parsed: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``processed``: tokens, stop words removed, one final 's' stripped, single spaces."""
    tokenized = remove_stop_words(with_tokens(parsed), stop_words)
    return tokenized.withColumn(
        "processed", F.array_join(F.transform("tokens", T.strip_token_suffix), " ")
    ).drop("tokens")


def labelled_corpus(parsed: DataFrame, stop_words: DataFrame) -> DataFrame:
    """file, line_no, id, label (0/1), content (cleaned) and processed text."""
    out = with_processed(parsed, stop_words)
    return out.select(
        "file", "line_no", "id", T.binary_label("label").alias("label"), T.clean_content("content").alias("content"), "processed"
    )


def term_weights(corpus: DataFrame, keys: list[str], text: str = "processed") -> DataFrame:
    """(keys, term, tf, df, weight) for each distinct term of each document: tf * ln((N + 1) / (df + 1)).

    Terms are the pieces between single spaces. Counts are stored once and read for both sides of the
    join; rows of a very common term can be split over tasks, since only its one count is matched to them.
    """
    spark = corpus.sparkSession
    terms = corpus.select(*keys, F.explode(F.split(text, " ")).alias("term")).where("term != ''")
    folder = run_folder(spark, "term-counts")
    terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    documents = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.col("tf") * F.log((F.lit(corpus.count()) + 1) / (F.col("df") + 1))
    return counts.join(documents, "term").select(*keys, "term", "tf", "df", weight.alias("weight"))
