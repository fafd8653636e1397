"""File utilities built on the Hadoop FileSystem API, so they support any location Spark can read."""

import re

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_PATH_SEPARATOR = "\0"


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted paths under ``folder`` that match a Hadoop glob, or an empty list if the folder is missing."""
    fs, path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(path)
    return (
        sorted(
            _to_string_list(spark, _java_class(spark, "FileUtil").stat2Paths(matches))
        )
        if matches
        else []
    )


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files."""
    return _to_string_list(rows.sparkSession, rows._jdf.inputFiles())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a text file, failing if it already exists."""
    fs, path = resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, location: str, text: str = "") -> bool:
    """Create a file if it does not exist, and return whether this call created it."""
    try:
        create_text(spark, location, text)
    except Py4JJavaError:
        if not is_file(spark, location):
            raise
        return False
    return True


def move_if_present(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, or do nothing if the source no longer exists."""
    fs, path = resolve(spark, source)
    if (
        fs.exists(path)
        and not fs.rename(path, resolve(spark, target)[1])
        and fs.exists(path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def set_modified(spark: SparkSession, location: str, epoch_ms: int) -> None:
    fs, path = resolve(spark, location)
    fs.setTimes(path, epoch_ms, -1)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _java_class(spark, "Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _to_string_list(spark: SparkSession, array: JavaObject) -> list[str]:
    # Concatenate in the JVM, because fetching elements individually takes three Py4J calls per path.
    joined = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(array)
        .mkString(_PATH_SEPARATOR)
    )
    return joined.split(_PATH_SEPARATOR) if joined else []
