"""Helpers for the cluster's shared file system, including scratch space for intermediate tables."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, class_name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers and writers resolve it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as a single string to avoid a Py4J round trip per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return sorted(
        f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path.rpartition('/')[0]}/.{uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as file:
        file.write(bytearray(text.encode()))
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docgrid-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under the folder that the cluster names in `spark.checkpoint.dir`."""
    return f"{_temporary_root.get() or _get_shared_root(spark)}/docgrid-{label}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under one temporary folder, and delete it on exit."""
    folder = new_scratch_path(spark, "run")
    make_folder(spark, folder)
    token = _temporary_root.set(folder)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        file_system, hadoop_path = _resolve(spark, folder)
        file_system.delete(hadoop_path, True)


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch space and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, lets each reader prune columns,
    and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
