"""File system helpers built on the Hadoop FileSystem API, so any shared file system works."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"
SINGLE_MACHINE_MASTERS = ("local", "local-cluster")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds partial output from a failed or still running Spark job.

    Unlike ``is_complete``, this also works for tables whose writers leave no ``_SUCCESS`` marker.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path) or is_complete(spark, path):
        return False
    return exists(spark, f"{path}/_temporary") or get_dir_size(spark, path) == 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the session and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_max_numbered_entry(spark: SparkSession, directory: str) -> int:
    """Return the highest numeric entry name in a directory, or 0 if there is none."""
    return max(
        (int(name) for name in list_dir(spark, directory) if name.isdigit()), default=0
    )


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the size of a directory in bytes, including its subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. The path must not exist yet."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def remove_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] not in SINGLE_MACHINE_MASTERS:
            raise ValueError(
                f"set {SHARED_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quaymark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_workspace(spark: SparkSession, job: str) -> str:
    """Return a unique workspace path under the shared directory for one run of a job."""
    return f"{get_shared_dir(spark)}/quaymark/{job}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a checkpoint in the shared directory, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
