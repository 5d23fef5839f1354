"""File operations missing from the DataFrame API, implemented with Spark's Hadoop FileSystem.

Only "not found" is treated as a missing path. Any other failure, such as a permission error or timeout, is raised.
"""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path without the file system's scheme and host."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def files_below(spark: SparkSession, location: str) -> Iterator[tuple[str, JavaObject]]:
    """Yield the relative path and Hadoop FileStatus of each file at or under `location`, one folder at a time."""
    fs, path = _get_fs_and_path(spark, location)
    pending_folders = [("", path)]
    while pending_folders:
        prefix, folder = pending_folders.pop()
        for status in fs.listStatus(folder):
            child = status.getPath()
            if status.isDirectory():
                pending_folders.append((f"{prefix}{child.getName()}/", child))
            else:
                yield prefix + child.getName(), status


def get_file_status(spark: SparkSession, location: str) -> JavaObject:
    """Return the Hadoop FileStatus of a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises `FileExistsError` instead of overwriting the target."""
    (fs, old), (_, new) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"Could not move {source} to {target}")


def copy_if_absent(spark: SparkSession, status: JavaObject, target: str) -> None:
    """Atomically copy a file to `target`, preserving its modification time. Does nothing if `target` exists."""
    fs, path = _get_fs_and_path(spark, target)
    if fs.exists(path):
        return
    hadoop_conf = spark._jsc.hadoopConfiguration()
    source = status.getPath()
    temp_path = path.getParent().suffix(f"/.{uuid.uuid4().hex}.draft")
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        source.getFileSystem(hadoop_conf), source, fs, temp_path, False, hadoop_conf
    )
    fs.setTimes(temp_path, status.getModificationTime(), -1)
    move(spark, temp_path.toString(), target)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children."""
    fs, path = _get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)]


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Only used for folders created by the current run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises `FileExistsError` if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"Another run has already written {location}")


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of Spark output files under `folder`, for formats whose extension Spark does not know."""
    fs, path = _get_fs_and_path(spark, folder)
    files = fs.listFiles(path, True)
    while files.hasNext():
        file_path = files.next().getPath()
        name = file_path.getName()
        if name.endswith(old) and not fs.rename(
            file_path, file_path.getParent().suffix(f"/{name.removesuffix(old)}{new}")
        ):
            raise OSError(f"Could not rename {file_path.toString()}")
