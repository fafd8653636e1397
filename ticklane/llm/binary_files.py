"""Read and write binary files from Spark tasks on any filesystem supported by Arrow."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from ticklane.sources import files


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a location with its scheme and absolute path so it resolves identically on every node."""
    fs, path = files.resolve(spark, location)
    return fs.makeQualified(path).toString()


def open_input(location: str) -> pa.NativeFile:
    """Open a fully qualified path for random access, using memory mapping if local and range reads otherwise."""
    fs, path = _resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )


def open_output(location: str) -> pa.NativeFile:
    """Open a fully qualified path for writing, creating its parent directory if needed."""
    fs, path = _resolve_filesystem(location)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, safe="/:@"))
