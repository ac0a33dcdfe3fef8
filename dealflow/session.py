"""Spark session settings and the shared work folder of jobs.

Jobs that write tables (snapshots, exports, stream sinks and checkpoints) put
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
so that any executor can read them back after a failure. Only a local-mode
session without that setting (a laptop or a test) gets a fresh temporary
folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a session that runs this library. Adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time and
# splits skewed join partitions; the session time zone is fixed so that
# timestamp text never depends on the machine. The cleaning projection is
# wide (one expression per sheet column); a stage whose generated method
# outgrows the JVM's JIT limit (8000 bytes) would run as interpreted
# bytecode, so such a stage falls back to per-operator generated code,
# which is split into small compiled methods.
RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dealflow", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder. Uses ``spark.checkpoint.dir``
    or a folder already set on the context; a local-mode session with neither
    gets a new temporary folder. On a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of an executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealflow-checkpoints-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job that writes tables, inside the
    shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
