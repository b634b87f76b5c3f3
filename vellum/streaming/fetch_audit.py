"""Running daily counts of manifest download outcomes while the fetch log is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

FETCH_LOG_SCHEMA = ("log_id bigint, run int, work_id string, item_id string, url string, filename string, "
                    "status string, http_status int, attempts int, error string, fetched_at timestamp")


def utc_day(ts) -> F.Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    wall_clock = ts.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall_clock))


def daily_outcomes(log: DataFrame) -> DataFrame:
    """``(run, day, rows, ok, not_found, failed)`` over a log stream.

    A row repeated under its ``log_id`` counts once and a late row still updates its own day,
    however late either comes: there is no watermark, and every ``log_id`` stays in the
    state, which :func:`fetch_audit_stream` keeps on disk.
    """
    unique = log.dropDuplicates(["log_id"])
    day = utc_day(F.col("fetched_at"))
    return unique.groupBy("run", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "not_found").alias("not_found"),
        F.count_if(F.col("status") == "failed").alias("failed"))


def fetch_audit_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                       files_per_trigger: int = 1, once: bool = True) -> DataFrame:
    """Stream fetch-log files from ``folder`` and keep the counts table at ``table`` current.

    Each batch overwrites the small counts table from the state store, so a
    batch replayed after a restart writes the same table again.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    log = (spark.readStream.schema(FETCH_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(folder))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (daily_outcomes(log).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return spark.read.parquet(table)
