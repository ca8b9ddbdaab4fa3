"""Session settings and the shared working folder of a job.

Jobs that write tables, keep streaming checkpoints or cut lineage need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never invented.  Only
a local-mode session without that setting (a laptop or a test) gets a fresh
folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a job over the bronze table benefits from at any size: runtime
# re-planning (AQE) coalesces small shuffle partitions, turns joins against
# small sides into broadcasts after measuring them, and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "rxflow", **conf) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session.

    Returns ``spark.checkpoint.dir`` (or the context's checkpoint directory)
    when set.  A local-mode session without either gets a new temporary
    folder, registered as the context's checkpoint directory.  A cluster session without it is an error, because a folder
    local to the driver is invisible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder shared by all executors before running this job"
        )
    root = tempfile.mkdtemp(prefix="rxflow-")
    # spark.checkpoint.dir is fixed at start-up; register the folder with the
    # context instead, where later calls (and checkpoint()) find it.
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared working folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
