"""Reading the input tables of a data folder and the shared work folder of a session."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; jobs keep their tables,
    checkpoints and lineage cuts there.

    A session that names none gets a fresh private folder only when it runs in local mode
    (one machine, so a local folder is shared by all its tasks); on a cluster this raises."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="skytrace-shared-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/skytrace-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a fresh parquet table in the shared folder and read it back, so later
    stages restart from stored data rather than recomputing a long plan after a lost executor."""
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stream_source_path(path: str) -> str:
    """Path a file stream can read: folders as they are; a single file as a glob matching
    exactly that file (the file source needs a folder or a pattern)."""
    path = path.rstrip("/")
    if path.endswith(".parquet") or path.endswith(".json"):
        return f"{path[:-1]}[{path[-1]}]"
    return path
