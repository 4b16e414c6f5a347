"""Read and write binary files in a shared folder from Spark tasks.

Failed or duplicate task attempts must not leave files that are read later. Each file is therefore
written to a temporary path and renamed once complete. Readers rely on a manifest, committed last by
Spark's own writer, that lists exactly the files from committed task attempts.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillwatch.storage.files import Folder, literal_path

_MANIFEST_FILE = "listing.parquet"


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. Raises FileExistsError if it exists and is not empty."""
    folder = Folder(spark, path)
    if folder.find("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by streaming to a temporary path and renaming it on success."""
    file_system, location = _resolve_filesystem(folder)
    temp_path = f"{location}/.{uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{location}/{name}")


def open_file(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def commit_manifest(manifest_df: DataFrame, folder: Folder) -> DataFrame:
    """Run the file-writing tasks and commit their metadata rows as the manifest."""
    manifest_df.write.parquet(folder / _MANIFEST_FILE)
    return read_manifest(manifest_df.sparkSession, folder, manifest_df.schema.toDDL())


def has_manifest(folder: Folder) -> bool:
    return folder.has(_MANIFEST_FILE)


def read_manifest(spark: SparkSession, folder: Folder, schema: str) -> DataFrame:
    """Read a folder's manifest. Raises FileNotFoundError if the write job did not finish."""
    if not folder.find(f"{_MANIFEST_FILE}/part-*"):
        raise FileNotFoundError(f"{folder.path} holds no finished set of files")
    return spark.read.schema(schema).parquet(literal_path(folder / _MANIFEST_FILE))


def repartition_by_file(files_df: DataFrame, n_files: int) -> DataFrame:
    """Repartition `n_files` rows with distinct `file` values so that each gets its own task."""
    return files_df.repartitionByRange(max(n_files, 1), "file")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (shared mount, HDFS, S3, GCS or Azure) to an Arrow filesystem and path."""
    scheme, _, location = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
