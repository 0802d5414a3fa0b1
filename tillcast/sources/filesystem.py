"""Hadoop FileSystem helpers for listing, renaming and small-file I/O on any path Spark can read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_hidden(relative_path: str) -> bool:
    """Return whether readers skip a path because a component matches ``.*`` or ``_*``, or is an incomplete upload."""
    return any(
        name.startswith((".", "_")) or name.endswith("._COPYING_")
        for name in relative_path.split("/")
    )


def list_files(
    spark: SparkSession, folder: str, with_hidden: bool = False
) -> list[str]:
    """Recursively list files as sorted relative paths. Hidden files are skipped unless ``with_hidden`` is set."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    paths = []
    for status in fs.listStatus(hadoop_path):
        if is_hidden(name := status.getPath().getName()) and not with_hidden:
            continue
        if status.isDirectory():
            paths += [
                f"{name}/{subpath}"
                for subpath in list_files(spark, f"{folder}/{name}", with_hidden)
            ]
        else:
            paths.append(name)
    return sorted(paths)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on application exit if not removed earlier.

    These folders are the only thing the library deletes, and each instance can only delete the one it created.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        if not self._system.mkdirs(self._location):
            raise OSError(f"Could not create {self.path}")
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
