"""Streaming preprocessing of labelled mail lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelkit.functions import text as T
from reelkit.operators import corpus as C
from reelkit.sources.mail import parse_lines


def corpus_stream(
    lines: DataFrame, stop_words: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the preprocessed corpus row of every non-header line to ``out`` exactly once.

    Each line is processed on its own (the header is line 1 of its file), so
    files may arrive in any order and split across batches. The stop list is
    read once from the static table and inlined into the plan.
    """
    words = C.stop_word_list(stop_words)
    parsed = parse_lines(lines)
    processed = parsed.select(
        "file",
        "line_no",
        "id",
        T.binary_label("label").alias("label"),
        T.preprocess(T.clean_content("content"), words).alias("processed"),
    )
    writer = processed.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
