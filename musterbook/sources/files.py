"""File and directory helpers that work on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every cluster node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create folder {folder}")


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def create_file(spark: SparkSession, path: str) -> JavaObject:
    """Create a file and return an output stream for the caller to close. Fail if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.create(hadoop_path, False)


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted on `close` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/musterbook-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._own_folder = _get_fs_and_path(spark, self.path)
        self._system.deleteOnExit(self._own_folder)

    def close(self) -> None:
        """Recursively delete only the directory created by this instance."""
        self._system.delete(self._own_folder, True)
        self._system.cancelDeleteOnExit(self._own_folder)
