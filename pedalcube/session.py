"""Where jobs keep their stored tables and lineage checkpoints.

On a cluster both locations must be shared storage: ``spark.checkpoint.dir``
for checkpoints and ``spark.pedalcube.output.dir`` for the tables and CSV exports
the jobs write.  A session that does not name the latter gets a fresh folder of
its own in Spark's warehouse, which all executors reach; a local-mode session
gets fresh scratch folders for both.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.pedalcube.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pedalcube-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder of stored tables and exports for this session."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    if _is_local(spark):
        root = tempfile.mkdtemp(prefix="pedalcube-out-")
    else:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/pedalcube-{uuid.uuid4().hex}"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root
