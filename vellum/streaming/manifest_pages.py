"""Count manifest pages as files land in the harvest folder, as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.operators.manifests import page_counts

# Columns of Spark's binary-file source, which is also the shape of a folder listing table.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def harvest_folder_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the ``*.json`` files of a harvest folder, oldest first.

    Spark's file sources skip zero-length files, so an empty file left by a
    failed download does not appear here; use :func:`listing_stream` on a
    listing table when every file must be counted.
    """
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.json").option("maxFilesPerTrigger", files_per_trigger).load(folder))


def listing_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream Parquet chunks of file rows ``(path, modificationTime, length, content)``, oldest chunk first."""
    return (spark.readStream.schema(BINARY_FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def manifest_page_stream(spark: SparkSession, files: DataFrame, table: str, checkpoint: str,
                         once: bool = True) -> DataFrame:
    """Append the page count of every streamed manifest file to the Parquet table at ``table``.

    The checkpoint records which input files were taken and the file sink
    commits each batch exactly once, so a restart after a stop neither
    loses nor repeats a file.  With ``once`` the query processes what is
    there and stops; otherwise it keeps running (see ``spark.streams``).
    """
    writer = (page_counts(files).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return spark.read.parquet(table)
