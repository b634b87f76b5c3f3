"""A table that batches of changes update in place, a part at a time.

Records are dealt to parts by a hash of their id.  A batch adds the records that it changes to
their parts, as newer versions next to the old ones, so it writes about as much as it changes.
Once a part's later versions outnumber its first records, the next batch writes that part anew.
Last comes one small list that says which batches each part consists of.  Until that list is
complete the table is the one before the batch, so a batch that stops half-way harms nothing,
and a replayed one writes the same versions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vellum.sources.csv_export import finished

PARTS = 16
SHARES = 12  # tasks that write one part of a new table


def part_of(column: str = "id", parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


class MergedTable:
    """The table under ``folder``; its parts and versions lie in ``part=<n>`` folders below ``v=<batch>``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, parts: int = PARTS):
        self.spark, self.folder, self.schema, self.parts = spark, folder, schema, parts

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        """The numbers in the names of the folders ``<prefix><number>`` below ``folder``, ascending."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))

    def versions(self, before: int | None = None) -> dict[int, dict[int, int]]:
        """The batches that each part consists of, oldest first, with their numbers of records there.

        This is as of the last complete batch (before ``before``).
        """
        for batch in reversed(self._numbers(f"{self.folder}/lists", "v=")):
            if (before is None or batch < before) and finished(self.spark, f"{self.folder}/lists/v={batch}"):
                found: dict[int, dict[int, int]] = {}
                rows = self.spark.read.schema("part int, version long, records long").parquet(f"{self.folder}/lists/v={batch}").collect()
                for row in sorted(rows, key=lambda row: (row["part"], row["version"])):
                    found.setdefault(row["part"], {})[row["version"]] = row["records"] or 0
                return found
        return {}

    def read(self, before: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The current records, or those of the parts in ``only``."""
        held = {part: list(batches) for part, batches in self.versions(before).items() if only is None or part in only}
        if not held:
            return self.spark.createDataFrame([], self.schema)
        # The names of the folders tell the batch that wrote a record.
        schema = StructType([*self.schema.fields, StructField("v", LongType()), StructField("part", IntegerType())])
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        records = reader.parquet(*[f"{self.folder}/v={batch}/part={part}" for part, batches in held.items() for batch in batches])
        later = [f"{self.folder}/v={batch}/part={part}" for part, batches in held.items() for batch in batches[1:]]
        if later:
            newest = reader.parquet(*later).groupBy("id").agg(F.max("v").alias("newest"))
            records = records.join(newest, "id", "left").where(F.col("v") == F.coalesce("newest", "v"))
        return records.select(self.schema.names)

    def write(self, records: DataFrame, batch: int) -> None:
        """Replace the parts that ``records`` belong to; ``records`` has all that these parts hold from now on.

        Of records that share an id, one is kept.  They are dealt out once, for that and for the parts.
        """
        dealt = records.withColumns({"part": part_of("id", self.parts), "_share": F.pmod(F.hash("id"), F.lit(SHARES))})
        unique = dealt.repartition("part", "_share").dropDuplicates(["part", "_share", "id"]).drop("_share")
        self._store(unique, batch, set(range(self.parts)))

    def merge(self, changes: DataFrame, batch: int) -> None:
        """Replace or add the records of ``changes``, one for each id."""
        held = self.versions(batch)
        counts = changes.groupBy(part_of("id", self.parts).alias("part")).count().collect()
        outgrown = set()
        for part, added in counts:
            first, *later = held.get(part, {}).values() or (0,)
            if sum(later) + added > first:
                outgrown.add(part)
        if any(part in held for part in outgrown):
            old = self.read(batch, outgrown).join(changes.select("id"), "id", "left_anti")
            changes = old.select(self.schema.names).unionByName(changes)
        self._store(changes.withColumn("part", part_of("id", self.parts)).hint("rebalance", "part"), batch, outgrown)

    def _store(self, records: DataFrame, batch: int, anew: set[int]) -> None:
        """Write ``records`` by ``part`` and list them: alone for the parts in ``anew``, after the earlier batches for others."""
        target = f"{self.folder}/v={batch}"
        records.write.mode("overwrite").partitionBy("part").parquet(target)
        versions = self.versions(batch)
        for part, count in self.spark.read.schema("part int").parquet(target).groupBy("part").count().collect():
            versions[part] = ({} if part in anew else versions.get(part, {})) | {batch: count}
        rows = [(part, version, count) for part, batches in sorted(versions.items()) for version, count in batches.items()]
        listed = self.spark.createDataFrame(rows, "part int, version long, records long")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/lists/v={batch}")
