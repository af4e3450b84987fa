"""Reading application event-log folders from storage into log-line rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.eventlog import EventLogError, with_folder
from tidewater.operators.numbering import number_rows

#: Only files named like this can be event logs.
LOG_FILE_GLOB = "{eventlog,events_}*"
#: A numbered log file's name and the suffix of its codec.
COMPRESSED_PART = r"(/events_[0-9]+_[^/]*)\.(zstd|zst|gz|bz2|deflate)$"


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every event-log file under ``path`` as ``path, line_no, line``.

    Files are read on the executors, plain or compressed (gzip, bzip2, deflate, zstd, by file
    extension); the paths of numbered files are given without the codec's suffix.  Line numbers are
    restored per file from the split each line came from and its position within the split, so no
    file is read on the driver.  Raises :class:`EventLogError` when there is no file under ``path``,
    or a folder with files has no log file among them.
    """
    # only names are read here, not contents
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    folders = with_folder(listed).groupBy("app_dir").agg(F.count("part").alias("logs"))
    found = folders.orderBy("logs", "app_dir").limit(10).collect()
    if not found or found[0].logs == 0:
        raise EventLogError(f"no event log files in {', '.join(r.app_dir for r in found if r.logs == 0) or path}")
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", LOG_FILE_GLOB)
        .text(path)
        .select(
            F.regexp_replace(file_path, COMPRESSED_PART, "$1").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    numbered = number_rows(raw, ["path"], ["_block"], "_row", "line_no")
    return numbered.select("path", F.col("line_no").cast("long").alias("line_no"), "line")
