"""Table access and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table `name` stored as `<root>/<name>.parquet`.

    With `schema`, the files are read with that declared schema instead of the
    one stored in the footers.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(root, f"{name}.parquet"))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None where no data lies; a table that can't be read raises."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Taken from the cluster's `spark.checkpoint.dir` setting, or from a
    checkpoint folder already set on the context. On a local master with
    neither, a fresh temporary folder becomes the checkpoint folder so every
    later call agrees. On a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeside-"))
    return sc.getCheckpointDir().rstrip("/")


_made: set[str] = set()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work folder that no earlier run has used."""
    path = os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _made.add(path)
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a single file lies at `path`, in whatever store Spark reads it from."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isFile()


def remove_output(spark: SparkSession, path: str) -> None:
    """Removes a folder that this process got from `new_output_dir`; any other path raises."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` to reliable shared storage and return the stored copy."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(work_dir(spark), "lineage"))
    return df.checkpoint(eager=True)
