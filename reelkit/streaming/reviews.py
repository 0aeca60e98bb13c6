"""Streaming normalisation and de-duplication of crawled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelkit.operators import reviews as R


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def normalize_stream(
    raw: DataFrame,
    out: str,
    quarantine: str,
    checkpoint: str,
    keep: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Normalise a stream of raw reviews into ``out``; malformed ratings go to ``quarantine``.

    The job is stateless: no watermark, so a row is never dropped for arriving late.
    Each micro-batch writes both outputs under its own batch id, so a batch
    replayed after a failure replaces its earlier partial output. The batch is read
    once for each output, which takes less time and memory than to hold its reviews.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        R.normalize_valid(batch, keep=keep).write.mode("overwrite").parquet(_batch_path(out, batch_id))
        R.quarantine(batch).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def dedup_stream(
    raw: DataFrame,
    out: str,
    checkpoint: str,
    keys: tuple[str, ...] = ("review_id", "scraped_at"),
    available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct record of a review stream to ``out`` exactly once.

    Records with equal ``keys`` are copies of one fetch, so only the keys are
    kept in state, not the review bodies. Copies may arrive far apart and a
    first copy may be old, so there is no watermark: state is never expired and
    no record is ever dropped as late. State grows with the distinct fetches;
    at scale run the session with the RocksDB state store provider so it lives
    off the JVM heap.
    """
    deduped = raw.dropDuplicates(list(keys))
    writer = deduped.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
