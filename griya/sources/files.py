"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import re
import uuid
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark import RDD
from pyspark.sql import SparkSession

_NAME_LENGTH = 32
_names_given: set[str] = set()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def to_arrow_uri(uri: str) -> str:
    """Convert a fully qualified Spark URI to pyarrow's format, for tasks that open files directly."""
    return quote(uri.replace("s3a://", "s3://", 1), safe=":/@")


def _escape_glob(location: JavaObject) -> str:
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", location.toString())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    file_system, location = _resolve(spark, path)
    return file_system.makeQualified(location).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder."""
    file_system, location = _resolve(spark, path)
    return file_system.getFileStatus(location).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, location = _resolve(spark, path)
    return file_system.exists(location)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of ``path``."""
    file_system, location = _resolve(spark, path)
    return file_system.makeQualified(location).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, location = _resolve(spark, folder)
    if not file_system.exists(location):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(location)
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    file_system, location = _resolve(spark, folder)
    matches = (
        file_system.globStatus(
            _resolve(spark, f"{_escape_glob(location)}/{pattern}")[1]
        )
        or ()
    )
    pattern_depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-pattern_depth:])
        for status in matches
    )


def find_hidden(spark: SparkSession, folder: str, ending: str) -> str | None:
    """Recursively find a file that Spark readers skip because it starts with _ or a dot. ``ending`` is a suffix glob."""
    file_system, location = _resolve(spark, folder)
    parent_glob = _escape_glob(location)
    while len(file_system.globStatus(_resolve(spark, f"{parent_glob}/*")[1]) or ()):
        for status in (
            file_system.globStatus(_resolve(spark, f"{parent_glob}/[_.]*{ending}")[1])
            or ()
        ):
            return status.getPath().toString()
        parent_glob += "/*"
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, location = _resolve(spark, path)
    stream = file_system.create(location, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a hidden name, then rename it so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    write_text(spark, f"{folder}/_{name}", text)
    file_system, location = _resolve(spark, path)
    if not file_system.rename(_resolve(spark, f"{folder}/_{name}")[1], location):
        raise OSError(f"{path} could not be created.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, location = _resolve(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    file_system, location = _resolve(spark, path)
    file_system.mkdirs(location)


def make_temp_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder that is deleted on application exit, and return its fully qualified URI."""
    file_system, location = _resolve(spark, path)
    if file_system.exists(location):
        raise FileExistsError(path)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return file_system.makeQualified(location).toString()


def move_with_mtime(
    spark: SparkSession, source: str, target: str, modified_ms: int
) -> None:
    """Set a file's modification time, if the file system supports it, then move it to ``target``."""
    file_system, location = _resolve(spark, source)
    file_system.setTimes(location, modified_ms, -1)
    if not file_system.rename(location, _resolve(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


def generate_unique_name() -> str:
    """Generate and register a unique name. This application owns, and may delete, any path ending in it."""
    name = uuid.uuid4().hex
    _names_given.add(name)
    return name


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if it or its parent ends in a name from ``generate_unique_name``; otherwise return False."""
    if _names_given.isdisjoint(part[-_NAME_LENGTH:] for part in path.split("/")[-2:]):
        return False
    file_system, location = _resolve(spark, path)
    file_system.delete(location, True)
    return True


def remove_checkpoint(spark: SparkSession, checkpointed: RDD) -> None:
    """Delete an RDD's checkpoint folder. Call this only when nothing depends on the RDD anymore."""
    file_system, location = _resolve(spark, checkpointed.getCheckpointFile())
    file_system.delete(location, True)
