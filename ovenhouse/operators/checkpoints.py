"""Reliable checkpoints in the cluster's shared checkpoint folder.

Lineage is cut by writing an intermediate result as a Parquet table into the
shared checkpoint folder and reading it back, so that a lost executor never
forces a recomputation (for example of range-partition positions used for key
numbering).  Unlike ``DataFrame.checkpoint`` on an uncached plan, the input is
computed once, and the read-back table gives adaptive execution real sizes.
The folder comes from the session's ``spark.checkpoint.dir``; only a
local-mode session without one gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, configured if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (for example on HDFS or S3) "
                "before running the loader on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="ovenhouse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short lineage."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/ovenhouse-stage-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
