"""Mail-text jobs over ``message_lines`` (file, line_no, line) and ``stop_words`` (lang, word).

Line 1 of each file is a header. Every other line is split on tabs into id,
label and content; the label gives a 0/1 spam target and the content is
cleaned, tokenised, stripped of stop words and of one trailing 's' per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions import text as T
from reelkit.operators import corpus as C
from reelkit.operators import spam
from reelkit.sources.mail import parse_lines
from reelkit.sources.tables import table
from reelkit.sources.workspace import run_folder


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(table(spark, folder, "message_lines"))


def scan_labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """id, label text and content of every non-header line, as stored."""
    return _parsed(spark, folder)


def binary_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label text of each line and its 0/1 spam label."""
    return _parsed(spark, folder).select(
        "file", "line_no", F.col("label").alias("raw_label"), T.binary_label("label").alias("label")
    )


def clean_content(spark: SparkSession, folder: str) -> DataFrame:
    """Content without double quotes and outer white space."""
    return _parsed(spark, folder).select("file", "line_no", T.clean_content("content").alias("content"))


def tokenize_content(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of the cleaned content."""
    return C.with_tokens(_parsed(spark, folder)).select("file", "line_no", "tokens")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens without stop words of any language (case-sensitive)."""
    tokens = C.with_tokens(_parsed(spark, folder)).select("file", "line_no", "tokens")
    return C.remove_stop_words(tokens, table(spark, folder, "stop_words"))


def detect_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Per token occurrence: whether it ends in a lowercase 's', and its stem."""
    tokens = C.with_tokens(_parsed(spark, folder)).select("file", "line_no", F.posexplode("tokens").alias("p", "token"))
    return tokens.select(
        "file",
        "line_no",
        (F.col("p") + 1).cast("int").alias("pos"),
        "token",
        T.split_suffix("token").alias("s"),
    ).select("file", "line_no", "pos", "token", "s.has_suffix", "s.stem")


def strip_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned content with one final 's' removed from every white-space separated term."""
    return _parsed(spark, folder).select("file", "line_no", T.strip_suffixes(T.clean_content("content")).alias("text"))


def preprocess_document(spark: SparkSession, folder: str) -> DataFrame:
    """The preprocessed text of each line's content."""
    return C.with_processed(_parsed(spark, folder), table(spark, folder, "stop_words")).select(
        "file", "line_no", "processed"
    )


def preprocess_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's id, 0/1 label and preprocessed text."""
    out = C.with_processed(_parsed(spark, folder), table(spark, folder, "stop_words"))
    return out.select("file", "line_no", "id", T.binary_label("label").alias("label"), "processed")


def prepare_spam_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus (label, cleaned content, processed text) written as a table."""
    corpus = C.labelled_corpus(_parsed(spark, folder), table(spark, folder, "stop_words"))
    out = run_folder(spark, "spam-corpus")
    corpus.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def corpus_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How often each term occurs in each mail, weighted by how rare it is among all mails."""
    return C.term_weights(preprocess_corpus(spark, folder), ["file", "line_no"])


def train_spam_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a spam filter on about 75% of the mails and report how well it does on the rest."""
    work = run_folder(spark, "spam-filter")
    spam.mark_sides(preprocess_corpus(spark, folder)).write.parquet(f"{work}/mails")
    mails = spark.read.parquet(f"{work}/mails")
    spam.fit(mails.where("side = 'train'")).write().save(f"{work}/filter")
    return spam.evaluate(spam.load(f"{work}/filter"), mails)
