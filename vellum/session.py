"""Session helpers shared by the command-line jobs and the table-writing plans."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings a catalogue job wants on any cluster: adaptive execution coalesces
# small shuffles and splits skewed join partitions; UTC keeps calendar months
# and days independent of the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vellum", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the catalogue defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    This is the session's ``spark.checkpoint.dir`` when set, otherwise its
    warehouse folder; both name storage every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def work_location(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's outputs, keyed by the job and its inputs.

    Keying by input keeps runs over different catalogues apart while a rerun
    over the same input lands in the same place and overwrites it.
    """
    digest = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/vellum/{job}/{digest}"


def table_name(job: str, *inputs: str) -> str:
    """A catalog table name for one job's output over the given inputs."""
    digest = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:8]
    return f"{job}_{digest}"
