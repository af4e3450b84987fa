"""The parcel status fold driven by a stream: each micro-batch is one batch of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.status import StatusFold


def start_status_fold(
    spark: SparkSession, messages: DataFrame, state_dir: str, checkpoint: str, first_step: int = 0
) -> tuple[StreamingQuery, StatusFold]:
    """Apply every micro-batch of ``messages`` to the state left by the previous one.

    The state after micro-batch *n* is written to its own folder and marked
    complete; a retried micro-batch recomputes from the last state completed
    before it, so a retry leaves the same state as a single attempt.  The
    stream checkpoint makes a restart resume after the last committed batch.

    Micro-batches are numbered from ``first_step``.  Where :meth:`StatusFold.load` put a state into
    ``state_dir`` beforehand, that is the step after it, and the stream goes on from that state.
    """
    fold = StatusFold(spark, state_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fold.step(batch, first_step + batch_id)

    query = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).start()
    return query, fold
