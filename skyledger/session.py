"""Session helpers: a local session for laptops and tests, and job work folders.

Jobs that write intermediate results keep them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "skyledger", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for the airline tables: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also used for ``checkpoint()``.

    Where the setting is unset and Spark runs in local mode (a laptop or a test), a new
    scratch folder is made and set; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="skyledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED_FLAG = "skyledger.workers.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for Arrow-batched replay steps).

    Zips the package once per session on the driver and adds it with ``addPyFile``,
    which uploads it to every executor; the zip is code, not job data. An installed
    package on every node makes this a no-op in effect.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="skyledger-code-")
    archive = shutil.make_archive(
        os.path.join(target, "skyledger"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
