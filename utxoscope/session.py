"""Session settings and the shared working folder.

Jobs that write (sinks, checkpoints, streaming state) put their files under
the folder the cluster names in ``spark.checkpoint.dir``. That setting is
read from the session; ``ensure_checkpoint_dir`` sets one only where it is
unset, as in local runs and tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "utxoscope", extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app_name) \
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**DEFAULT_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    return sc.getConf().get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, folder: str | None = None) -> str:
    """The session's checkpoint folder. Where none is set, one is set: the
    given ``folder``, else, in local runs only, a folder under the warehouse
    directory. A cluster must name shared storage."""
    d = checkpoint_dir(spark)
    if d is None:
        if folder is None:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            folder = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
        d = spark.sparkContext.getCheckpointDir() or folder
    return d


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + f"/runs/{job}/{uuid.uuid4().hex}"
