"""Directory helpers for any filesystem Spark supports, and scratch space shared by executors."""

import copy
import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

# Parent directory of the paths returned by `new_scratch_path`, unique to each process.
_PROCESS_SCRATCH_DIR = f"paystrata-{uuid.uuid4().hex}"


class Folder:
    """A directory on a Hadoop filesystem, with basic path operations and small-file I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of `name` under this directory."""
        return f"{self.root}/{name}"

    def below(self, name: str) -> "Folder":
        """Return a `Folder` for the subdirectory `name`."""
        subfolder = copy.copy(self)
        subfolder.root = self.path(name)
        return subfolder

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._fs.mkdirs(self._at(""))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._at(name))

    def count(self, pattern: str) -> int:
        """Count the files and directories matching a glob pattern."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories matching a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self._fs.mkdirs(self._at(target).getParent())
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.root)}/{pattern}")
            )
            or []
        )


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a path so that Spark readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder that `spark.checkpoint.dir` names.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    return (
        f"{_get_scratch_root(spark)}/{_PROCESS_SCRATCH_DIR}/{prefix}-{uuid.uuid4().hex}"
    )


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    scratch_folder = Folder(spark, _get_scratch_root(spark)).below(_PROCESS_SCRATCH_DIR)
    scratch_folder._fs.delete(scratch_folder._at(""), True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not (checkpoint_dir or re.fullmatch(r"local(\[.*\])?", sc.master)):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (checkpoint_dir or _get_local_temp_dir()).rstrip("/")


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="paystrata-")
