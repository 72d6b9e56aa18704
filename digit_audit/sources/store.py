"""Where jobs keep their tables, and a small versioned-table convention.

Stored tables live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and a restarted job see them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made and registered as the checkpoint folder; on a cluster the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    root = tempfile.mkdtemp(prefix="digit-audit-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the storage root."""
    return f"{storage_root(spark)}/digit_audit/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, so that the steps that read it don't each work it out again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class VersionedTable:
    """A table kept as numbered snapshots ``v000001``, ``v000002``, ...

    A snapshot counts once its ``_SUCCESS`` marker exists, so a write that
    dies half way is never read.  Writing the next version never touches the
    one being read, which makes read-merge-write cycles safe.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[1:]))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def read(self, schema=None) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(v))

    def write(self, df: DataFrame) -> int:
        v = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(self.version_path(v))
        return v

