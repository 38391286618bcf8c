"""Where jobs keep checkpoints and the tables they write.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelens-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pricing jobs")
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/pricelens/{job}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of the tables and the progress that ``job`` keeps for ``data_dir``.

    It lies below ``spark.checkpoint.dir``, so a later session finds it again;
    without that setting it lasts as long as the session's own checkpoint folder.
    """
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{(configured or root).rstrip('/')}/pricelens/{job}/{source}"


def reliable_checkpoint(spark: SparkSession, df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several actions (a check, then a write), so
    the expensive upstream plan runs once and a lost executor does not
    force recomputation from the raw tables.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
