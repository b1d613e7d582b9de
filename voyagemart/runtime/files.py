"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None if there is no match."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, non-recursively and including hidden entries."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        if not len(paths):
            return []
        # Fetching a single "{<path>,<path>}" string from the JVM is much faster than one Py4J call per path.
        serialized_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        parent_prefix = paths[0].toString().removesuffix(paths[0].getName())
        return f",{serialized_paths[1:-1]}".split(f",{parent_prefix}")[1:]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.pending"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class ManagedFolder(HadoopFileSystem):
    """A new, uniquely named directory under ``parent_dir``. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir}/{prefix}-{uuid4().hex}"

    def drop(self) -> None:
        self._system.delete(self._path(self.path), True)
