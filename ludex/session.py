"""Where jobs keep the tables they write.

Jobs that persist artifacts (clean tables, models, index snapshots, stream
checkpoints) write below the cluster's shared checkpoint folder, which Spark
names in ``spark.checkpoint.dir``. Only when a session has none, as in a local
test, is a private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's outputs below the shared folder.

    With ``key`` the folder is stable, so a rerun with the same key finds and
    replaces the same outputs, also from a later session, as Spark's own random
    folder for each session is left out. Without it every call gets a fresh folder.
    """
    if key:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
        return f"{root.rstrip('/')}/ludex/{job}/{key}"
    return f"{shared_dir(spark)}/ludex/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` can be read as a dataset (a marker written after a complete export)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("json").load(path).limit(1).collect()
        return True
    except AnalysisException:
        return False
