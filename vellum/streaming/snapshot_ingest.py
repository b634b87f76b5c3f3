"""Apply snapshot files to the works table as they arrive, as a restartable stream.

Each micro-batch takes the next arriving snapshot files.  Their valid
lines replace or add records by id, the newest snapshot date winning, then
the greater file, then the higher line number, exactly as in a batch
merge, and their bad lines go to a quarantine folder.  A batch writes only the
records that it changes, and a batch replayed after a restart gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vellum.sources import snapshot as SN
from vellum.sources.intermediate import saved
from vellum.sources.merged import MergedTable

LINES_SCHEMA = "file string, line_no bigint, line string"


PROVENANCE = "id string, origin string, file string, line_no bigint"


def tables(spark: SparkSession, works: DataFrame, folder: str) -> tuple[MergedTable, MergedTable]:
    """The stored works and where each of them came from; filled from ``works`` at the first start."""
    stored = MergedTable(spark, f"{folder}/works", works.schema)
    provenance = MergedTable(spark, f"{folder}/provenance", spark.createDataFrame([], PROVENANCE).schema)
    if not stored.versions():
        stored.write(works, -1)
    if not provenance.versions():
        provenance.write(works.select("id", F.lit("works").alias("origin"), F.lit(None).cast("string").alias("file"),
                                      F.lit(None).cast("bigint").alias("line_no")), -1)
    return stored, provenance


def apply_batch(batch: DataFrame, batch_id: int, stored: MergedTable, provenance: MergedTable, folder: str) -> None:
    """Merge one batch of snapshot lines; each line is parsed and checked once."""
    classified = saved(SN.classify_lines(batch), "lines")
    SN.quarantine(classified).write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")
    winners = saved(SN.newest_lines(classified), "winners")
    stored.merge(SN.parse_records(winners), batch_id)
    provenance.merge(winners.select("id", F.lit("snapshot").alias("origin"), "file", "line_no"), batch_id)


def snapshot_stream(spark: SparkSession, landing: str, works: DataFrame, folder: str,
                    files_per_trigger: int = 8, once: bool = True) -> DataFrame:
    """Stream snapshot line files from ``landing`` into the works table under ``folder``.

    Returns ``(id, origin, file, line_no)``, where each record came from; :func:`tables` reads
    the records themselves.
    """
    stored, provenance = tables(spark, works, folder)
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    writer = (lines.writeStream.foreachBatch(lambda b, i: apply_batch(b, i, stored, provenance, folder))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return provenance.read()
