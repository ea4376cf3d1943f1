"""Session defaults and the shared work folder.

Jobs that write (staging files, exports, streaming state) put their output
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
is shared by all executors, so a lost executor never takes written data with
it. Only a local-mode session without the setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fareflow session should carry; a cluster adds its own sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "fareflow", master: str | None = None, **conf) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh temporary folder; any other
    session must name one, because executors need a folder they all share.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareflow-ckpt-"))
        root = sc.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder; writers create it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/fareflow-runs/{name}-{uuid.uuid4().hex[:12]}"
