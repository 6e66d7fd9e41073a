"""Utilities for small control files on any file system available to the Spark session."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the full URI that Spark resolves a path to. Other libraries treat a path without a scheme as local."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Spark's catalog would resolve a relative path against its own directory."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def as_glob(path: str) -> str:
    """Escape glob metacharacters so that a path matches literally. Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_stream_glob(path: str) -> str:
    """Return a glob matching only this path. File streams require a non-glob path to be an existing folder."""
    parent, separator, name = as_glob(path.rstrip("/")).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def has_file_with_suffix(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether any entry name in a folder ends with `suffix`. The listing stops at the first match."""
    filesystem, hadoop_path = _resolve(spark, folder)
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if entries.next().getPath().getName().endswith(suffix):
            return True
    return False


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder doesn't exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json(spark: SparkSession, path: str) -> Any:
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically. Raise `FileExistsError` if it already exists."""
    rename(
        spark, _write_temp_file(spark, _resolve(spark, path)[0], path, content), path
    )


def replace_json(spark: SparkSession, path: str, content: Any) -> None:
    """Overwrite a JSON file, atomically if the file system supports atomic renames."""
    filesystem, target = _resolve(spark, path)
    if filesystem.getUri().getScheme() == "file":
        # Only the raw local file system overwrites on rename, and it keeps no checksum file that could go stale.
        filesystem = filesystem.getRaw()
        if not filesystem.rename(
            _resolve(spark, _write_temp_file(spark, filesystem, path, content))[1],
            target,
        ):
            raise OSError(f"Could not replace {path}")
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        _resolve(spark, _write_temp_file(spark, filesystem, path, content))[1],
        target,
        rename_options,
    )


def _write_temp_file(
    spark: SparkSession, filesystem: JavaObject, path: str, content: Any
) -> str:
    """Write `content` as JSON to a hidden temporary file next to `path`, and return that file's path."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    stream = filesystem.create(_resolve(spark, temp_path)[1], False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    return temp_path


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    filesystem, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise FileExistsError(new_path)


@contextmanager
def written_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to the new folder `path` only if the block succeeds."""
    staging_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
    yield staging_path
    rename(spark, staging_path, path)


class UniqueFolder:
    """A new, uniquely named folder in `parent`. Folders are removed only through the instance that created them."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.unique_name = uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{prefix}{self.unique_name}"
        self._system, self._folder = _resolve(spark, self.path)
        self._system.mkdirs(self._folder)

    def remove(self) -> None:
        self._system.delete(self._folder, True)

    def remove_child(self, name: str) -> None:
        self._system.delete(self._folder.suffix(f"/{name}"), True)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "ratemill-")
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._folder)
        super().remove()
