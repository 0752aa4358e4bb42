"""File utilities that use the Hadoop FileSystem API to work on any storage Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def unique_name() -> str:
    """Generate a name that is unique across runs and retries."""
    return uuid.uuid4().hex


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _get_fs_and_path(spark, str(location))
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    _, new_path = _get_fs_and_path(spark, new_location)
    if file_system.exists(new_path):
        raise FileExistsError(new_location)
    if not file_system.rename(path, new_path):
        raise OSError(f"could not rename {location} to {new_location}")


def create_text(spark: SparkSession, location: str, text: str) -> None:
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. ``location`` must not exist."""
    temp_location = f"{location}.{unique_name()}.draft"
    file_system, path = _get_fs_and_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_location, location)


def get_latest_modification_time(spark: SparkSession, folder: str) -> int:
    """Return the latest modification time in ``folder`` in epoch milliseconds, or 0 if no files."""
    file_system, path = _get_fs_and_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return max((status.getModificationTime() for status in statuses), default=0)


def set_modification_time(
    spark: SparkSession, location: str, epoch_millis: int
) -> None:
    file_system, path = _get_fs_and_path(spark, location)
    file_system.setTimes(path, epoch_millis, -1)


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.location = f"{parent}/{unique_name()}"

    def remove(self) -> None:
        file_system, path = _get_fs_and_path(self._spark, self.location)
        file_system.delete(path, True)
