"""Where jobs keep intermediate and output files.

Jobs that must write (saved models, corpora, wave folders, streaming
checkpoints) put their files under the shared folder that the cluster names
in ``spark.checkpoint.dir``.  That folder is visible to every executor, so
lineage can be cut there and a lost executor does not lose written data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


# Version of the folder layout below the shared root; output written in an
# older layout is never read by this one.
LAYOUT = "layout-4"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's output; reruns publish new versions in it."""
    return "/".join([shared_root(spark), "babeltide", LAYOUT, *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A folder unique to this run."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def dataset_key(sf_dir: str) -> str:
    """A short, file-name-safe key for a table folder."""
    import hashlib

    return hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:12]
