"""Where jobs write."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder set, a new temporary folder is made and
    registered; a cluster must name a shared folder itself.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="optionlake-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new name under the shared folder for one run of ``job``; its first writer creates it."""
    return f"{work_root(spark)}/optionlake/{job}-{uuid.uuid4().hex[:12]}"
