"""Hadoop FileSystem helpers for listing, moving and deleting files, for which PySpark has no native API."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Streaming file source options. By default, Spark ignores files more than a week older than the newest file.
LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [entry.getPath().getName() for entry in entries]


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the ``path`` and ``length`` of data files under ``paths``. Listing runs on executors and opens no files."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def get_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched from the JVM in one call instead of one per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\n", df._jdf.inputFiles()).splitlines()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so all readers resolve it to the same location."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}.")


class ManagedFolders:
    """Creates and tracks directories. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def __contains__(self, path: str) -> bool:
        parent, _, name = path.rpartition("/")
        return path in self._made or parent in self._made and name != ".."

    def make(self, path: str) -> str:
        """Create the directory ``path``, which must not already exist, and return it."""
        fs, hadoop_path = _resolve(self._spark, path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise OSError(f"{path} could not be made anew.")
        self._made.add(path)
        return path

    def remove(self, path: str) -> None:
        """Delete a directory created by :meth:`make`, or a direct child of one. Any other path is rejected."""
        if path not in self:
            raise PermissionError(f"{path} was not made by this run.")
        self._made.discard(path)
        fs, hadoop_path = _resolve(self._spark, path)
        fs.delete(hadoop_path, True)


@cache
def folders_of_run(spark: SparkSession) -> ManagedFolders:
    """Return the registry of directories created by stored tables in this session."""
    return ManagedFolders(spark)


def _resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
