"""Stream sinks whose results can be read back as ordinary tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_folder_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    A retried micro-batch overwrites only its own folder, so the sink is
    idempotent; reading ``out_dir`` gives every batch with its ``batch_id``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_per_key(emitted: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode output: each key's row from the last batch that emitted it."""
    picked = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_r")
    return emitted.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def write_stream(
    stream: DataFrame,
    fmt: str,
    mode: str = "append",
    name: str | None = None,
    checkpoint: str | None = None,
    trigger_seconds: float | None = None,
    available_now: bool = False,
    path: str | None = None,
    **options: str,
):
    """Start a stream into any sink: ``console`` (rows printed untruncated), ``memory``
    (a driver-side table named ``name``, for small results), ``parquet`` and the like.

    ``trigger_seconds`` runs a trigger at that interval; ``available_now``
    drains the input present at start and stops.  Returns the started query.
    """
    writer = stream.writeStream.format(fmt).outputMode(mode)
    if fmt == "console":
        writer = writer.option("truncate", "false")
    if name:
        writer = writer.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for key, value in options.items():
        writer = writer.option(key, value)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(path) if path else writer.start()


def materialize(df: DataFrame) -> None:
    """Compute every row of a batch DataFrame and keep none (the ``noop`` sink)."""
    df.write.format("noop").mode("overwrite").save()
