"""Session helpers: the shared work folder and lineage cuts.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir`` so that every executor can reach them and a lost
executor never loses a finished stage.  Only when that setting is absent and
Spark runs in local mode (tests, a laptop) is a private folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="attention-curves-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its Path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def publish(spark: SparkSession, staging: str, final: str) -> bool:
    """Atomically move a fully written ``staging`` folder to ``final``.

    Readers only ever see complete outputs: a folder appears under its final
    name after its write job committed.  Returns False if ``final`` exists.
    """
    fs, src = hadoop_fs(spark, staging)
    _, dst = hadoop_fs(spark, final)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {final}")
    return True


def count_files(spark: SparkSession, path: str, suffix: str = "") -> int:
    """Number of data files (not markers) directly or nested under ``path``."""
    fs, p = hadoop_fs(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")) and name.endswith(suffix):
            n += 1
    return n
