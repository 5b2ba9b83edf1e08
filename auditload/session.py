"""Session settings and the shared work folder.

Jobs that write (next ledger states, loaded targets, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``, a
shared location every executor can reach.  Only a local session without that
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the library expects: UTC wall-clock timestamps and adaptive execution,
# which coalesces small shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs, without the web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("auditload")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's files: the session's checkpoint folder.

    A local session that names none gets a new temporary folder.  On a
    cluster such a folder would exist on one machine only, so there a missing
    setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.split("[")[0] == "local":
            raise ValueError(f"Set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="auditload-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
        root = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path no earlier run used, under the shared work folder."""
    return f"{work_root(spark)}/auditload/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where a plan must not be evaluated twice (sampled range bounds,
    reads of a table that is about to be written, inputs of several actions).
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
