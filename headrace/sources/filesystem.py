"""Folder operations on any file system configured for the Spark session."""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)

    def qualified_path(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._resolve(name))

    def children(self) -> list[str]:
        """List the names in the folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(""))
        ]

    def create(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def new_child(self, parent: str) -> OwnedPath:
        """Return a unique subfolder path under ``parent``."""
        return OwnedPath(self, f"{parent}/{uuid.uuid4().hex}")

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class OwnedPath:
    """A subfolder created by this process. Only these paths can be deleted."""

    def __init__(self, base_folder: Folder, name: str) -> None:
        self._home = base_folder
        self.name = name
        self.path = f"{base_folder.path}/{name}"

    def child(self, name: str) -> OwnedPath:
        return OwnedPath(self._home, f"{self.name}/{name}")

    def publish(self, name: str) -> OwnedPath:
        """Rename the completed folder to ``name``, which must not already exist."""
        base_folder = self._home
        if base_folder.exists(name) or not base_folder._files.rename(
            base_folder._resolve(self.name), base_folder._resolve(name)
        ):
            raise FileExistsError(
                f"Another writer has created {base_folder.path}/{name}."
            )
        return OwnedPath(base_folder, name)

    def delete(self) -> None:
        """Recursively delete the folder and its contents."""
        self._home._files.delete(self._home._resolve(self.name), True)


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri()`` to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
