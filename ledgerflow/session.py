"""Session settings and shared working folders.

The library never owns the ``SparkSession``; callers pass it in. These helpers
give a recommended configuration and resolve the shared folder that staged
tables, stream checkpoints and lineage cuts are written to.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings that suit the jobs in this package on any cluster size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set, a local run gets a fresh local folder that later calls
    in the same session reuse; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ledgerflow-")
    log.warning("no checkpoint folder configured; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerflow/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, *by: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder; read it back.

    This cuts the lineage like a reliable checkpoint but computes the input
    a single time (an unpersisted checkpoint computes it twice), and the
    written table survives the loss of any executor. Rows with equal values in
    the columns ``by`` share a folder.
    """
    path = run_dir(df.sparkSession, purpose)
    if by:
        df.write.partitionBy(*by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
