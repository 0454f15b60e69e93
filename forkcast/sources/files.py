"""Read and write small text files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed via Hadoop's FileSystem API with the session's conf and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_type = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        """Return whether the named file exists in this directory."""
        return self._system.exists(self._path_type(self._path, name))

    def read(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists.

        A conflict between concurrent writers is only guaranteed to be detected on file systems
        where rename does not overwrite, such as HDFS.
        """
        tmp_path = self._path_type(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(tmp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            tmp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(
                f"Another job has already written {self._path}/{name}."
            )
