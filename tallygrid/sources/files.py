"""Small-file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. No method overwrites or deletes a file."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = path
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, rel_path: str):
        return self._new_path(f"{self._root}/{rel_path}")

    def exists(self, rel_path: str = "") -> bool:
        return self._fs.exists(self._at(rel_path))

    def is_folder(self, rel_path: str = "") -> bool:
        return self._fs.isDirectory(self._at(rel_path))

    def names(self, rel_path: str = "", folders_only: bool = False) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        entries = self._fs.listStatus(self._at(rel_path))
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if not folders_only or entry.isDirectory()
        )

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        self.write_bytes(rel_path, text.encode("utf-8"))

    def write_bytes(self, rel_path: str, content: bytes) -> None:
        stream = self._fs.create(self._at(rel_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, rel_path: str) -> None:
        self._fs.mkdirs(self._at(rel_path))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(
                f"could not rename {source} to {target} in {self._root}"
            )

    def move_parts(self, target: str) -> None:
        """Move Spark's part files from this directory to ``target``. Their names are unique, so they cannot collide."""
        self._fs.mkdirs(self._new_path(target))
        for name in self.names():
            if name.startswith("part-") and not self._fs.rename(
                self._at(name), self._new_path(f"{target}/{name}")
            ):
                raise OSError(f"could not move {name} from {self._root} to {target}")
