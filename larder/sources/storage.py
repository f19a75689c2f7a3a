"""Directory and small-file operations on any file system accessible to the Spark session."""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from larder.errors import StorageError

join = posixpath.join

# Output from previous runs is archived in a directory with this name instead of being deleted.
REPLACED_FOLDER = "_replaced"


class DirectoryEntry(NamedTuple):
    """An entry in a directory listing."""

    name: str
    is_folder: bool


class Storage:
    """Hadoop FileSystem wrapper for uniform access to local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_class = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._strings = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def is_read_by(self, path: str, df: DataFrame) -> bool:
        """Return whether `df` scans the file at `path` or any file under it."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri().toString()
        # Concatenate in the JVM, because DataFrame.inputFiles makes one Py4J call per file.
        input_files = self._strings.join("/\n", df._jdf.inputFiles()) + "/"
        # Hadoop and Spark differ on whether a URI without a host gets one slash or three.
        return f"{uri}/".replace(":///", ":/") in input_files.replace(":///", ":/")

    def entries(self, directory: str, pattern: str = "*") -> list[DirectoryEntry]:
        """List entries matching a glob in code point order, or none if not given a directory."""
        statuses = self._matches(directory, pattern)
        return sorted(
            DirectoryEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def count(self, directory: str, pattern: str = "*") -> int:
        """Count the entries matching a glob without fetching each one from the JVM."""
        return len(self._matches(directory, pattern))

    def count_numbered(self, path_for_index: Callable[[int], str]) -> int:
        """Count the files in a sequence numbered consecutively from 1.

        Binary search needs only a few lookups, whereas a listing grows with every micro-batch.
        """
        count, step = 0, 1
        while step:
            if self.exists(path_for_index(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Create or overwrite a small JSON file."""
        encoded = json.dumps(content, allow_nan=False).encode()
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(encoded)
        finally:
            stream.close()

    def commit_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file. Fails if it already exists."""
        temp_path = join(posixpath.dirname(path), unique_name("_draft-"))
        self.write_json(temp_path, content)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Fails if `target` already exists."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(source), hadoop_path
        ):
            raise StorageError(
                f"cannot create {target}: another writer may have been there first"
            )

    def set_aside(self, path: str, beside: str) -> str:
        """Archive `path` in the `_replaced` directory next to `beside` and return its new path."""
        parent, name = posixpath.split(self.qualified(beside))
        target = join(parent, REPLACED_FOLDER, name, unique_name(""))
        self.move(path, target)
        return target

    @contextmanager
    def new_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path and delete anything left there on exit."""
        temp_dir = join(parent, unique_name(prefix))
        try:
            yield temp_dir
        finally:
            fs, hadoop_path = self._locate(temp_dir)
            fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _matches(self, directory: str, pattern: str):
        fs, hadoop_path = self._locate(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        return fs.listStatus(hadoop_path, self._glob_class(pattern))


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs."""
    return f"{prefix}{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder named by `spark.checkpoint.dir`.

    Only a local session, whose tasks all run on one machine, may do without the setting.
    """
    return join(_get_scratch_root(spark), unique_name(f"larder-{label}-"))


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a scratch directory that is recursively deleted on exit."""
    return Storage(spark).new_folder(_get_scratch_root(spark), f"larder-{label}-")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise StorageError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_scratch_dir()


@cache
def _create_local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='larder-')}"
