"""File-based tables with atomic writes and snapshot reads.

Overwriting a directory deletes it first, which loses the table if the job fails or reads from that directory. Instead,
each write (a "load") goes to a new subdirectory and is committed once Spark writes its ``_SUCCESS`` marker::

    fact/load=000001-full-20210502T000000Z/     superseded
    fact/load=000002-full-20210503T000000Z/     latest full load
    fact/load=000003-add-20210504T000000Z/      append
    fact/load=000004-part/                      partition overwrite

A load of kind ``from000003`` is a compaction of the appends from that load number onwards. The optional trailing tag
identifies the load so that a restarted job can skip completed work. A table supports only one writer at a time.
"""

import json
import logging
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.operators.skew import row_salt
from tillhouse.session import set_conf_if_unset, get_shuffle_partitions
from tillhouse.sources import files
from tillhouse.sources.schemas import SchemaMismatchError, TableSpec

log = logging.getLogger(__name__)

_FULL = "full"
_ADD = "add"
_PART = "part"
_MERGED = "from"
_INHERITED = "inherited"
_LOAD_FOLDER = re.compile(
    rf"load=(\d+)-({_FULL}|{_ADD}|{_PART}|{_MERGED}(\d+))(?:-([\w.-]+))?", re.ASCII
)
# Manifest of per-partition file counts, written next to the _SUCCESS marker to detect missing files.
_FILE_COUNTS = "_FILE_COUNTS"
# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Metadata directories that identify table formats. Reading these tables as plain files would return deleted rows.
_LOG_DIR_TO_FORMAT = {"_delta_log": "delta", ".hoodie": "hudi"}
# Formats read with the declared schema, which treats naive timestamps as UTC. Other sources reject explicit schemas.
_FILE_FORMATS = ("parquet", "orc")
_LOADS_PER_MERGE = 8


class UnreadableTableError(RuntimeError):
    """Raised when a table does not exist, has missing files, or has unexpected content in its directory."""


class _Load(NamedTuple):
    number: int
    kind: str
    tag: str
    folder: str
    first: int


class _LoadPartition(NamedTuple):
    """The files of one partition within one load. ``partition`` is the partition value as a string."""

    load: _Load
    partition: str
    folder: str
    n_files: int


class StoredTable:
    """A table defined by ``spec`` and stored at ``path``, in any file format and file system that Spark supports.

    ``inherited`` is the path of existing data written by another system in ``inherited_format``. That data is read
    in place until a write replaces it, so it needs no initial copy, and it is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        inherited: str | None = None,
        storage_format: str = "parquet",
        inherited_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.inherited = inherited
        self.storage_format = storage_format
        self.inherited_format = inherited_format
        self._noted: dict[_Load, dict[str, int]] = {}
        # Run partition discovery in one wave of tasks instead of one task per daily partition.
        listing_parallelism = max(spark.sparkContext.defaultParallelism, 16)
        set_conf_if_unset(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        )

    def exists(self) -> bool:
        """Return whether the table has inherited data or any committed load."""
        return bool(self.inherited) or any(
            map(self._succeeded, reversed(self._started()))
        )

    def has_load(self, tag: str) -> bool:
        """Return whether a load with this tag has been committed."""
        found = any(
            load.tag == tag and self._succeeded(load) for load in self._started()
        )
        if found:
            log.info("%s already has the load %s", self.path, tag)
        return found

    def tags(self) -> Iterator[str]:
        """Return the tags of committed loads, newest first."""
        return (
            load.tag
            for load in reversed(self._started())
            if load.tag and self._succeeded(load)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Corrupt or missing files raise an error regardless of session settings."""
        active_loads = self._current()
        if not active_loads:
            raise UnreadableTableError(
                f"No write of {self.spec.name} has succeeded in {self.path}."
            )
        if active_loads[0].kind != _INHERITED:
            return self._read(self._pieces(active_loads))
        appended_dfs = (
            [self._read(self._pieces(active_loads[1:]))] if active_loads[1:] else []
        )
        return union_all([self._read_inherited(), *appended_dfs])

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.read() if self.exists() else self.spec.empty(self.spark)

    def read_recent(self) -> DataFrame:
        """Read from the latest non-empty append onwards, or read the whole table if there is no such append."""
        active_loads = self._current()
        for index, load in reversed(list(enumerate(active_loads))):
            if load.kind == _ADD and any(self._file_counts(load).values()):
                return self._read(self._pieces(active_loads[index:]))
        return self.read_or_empty()

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(self._laid_out(df), _FULL, tag)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` without modifying existing files. This is a no-op if ``tag`` is already committed."""
        if not (tag and self.has_load(tag)):
            self._write(self._laid_out(df), _ADD, tag)

    def replace_partitions(self, df: DataFrame, cleared: Iterable[object] = ()) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving all other files unchanged.

        Partitions whose values are in ``cleared`` are truncated even if ``df`` has no rows for them.
        """
        if not self.spec.partition_by:
            raise ValueError(f"{self.spec.name} has no partitions.")
        self._own_pieces()
        cleared_partitions = {
            NULL_PARTITION if value is None else str(value) for value in cleared
        }
        self._write(self._laid_out(df), _PART, cleared=cleared_partitions)

    def is_consolidated(self) -> bool:
        """Return whether the table consists of a single load, with no inherited data."""
        active_loads = self._current()
        return len(active_loads) == 1 and active_loads[0].kind != _INHERITED

    def consolidate(self) -> str:
        """Rewrite the table as one load if it is inherited or has multiple loads, and return that load's directory."""
        if not self.is_consolidated():
            self.replace(self.read())
        return self._current()[0].folder

    def gather_partitions(self) -> dict[str, str]:
        """Compact only the partitions that span multiple loads, then return the directory of every partition."""
        parts = self._own_pieces()
        load_counts = Counter(part.partition for part in parts)
        if fragmented_parts := [
            part for part in parts if load_counts[part.partition] > 1
        ]:
            self.replace_partitions(self._read(fragmented_parts))
            parts = self._own_pieces()
        return {part.partition: part.folder for part in parts}

    def partition_folders(self) -> list[str]:
        """Return the directories that contain the table's active data files."""
        return [part.folder for part in self._own_pieces()]

    def rewrite_partitions(self, max_files: Mapping[str, int]) -> None:
        """Rewrite each partition in ``max_files`` into at most the given number of files, without changing its data."""
        df = self._read(
            [part for part in self._own_pieces() if part.partition in max_files]
        )
        partition = F.coalesce(
            F.col(self.spec.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        file_index = F.pmod(
            row_salt(df),
            F.from_json(F.lit(json.dumps(max_files)), "map<string, int>")[partition],
        )
        self._write(
            df.repartition(
                get_shuffle_partitions(self.spark), self.spec.partition_by, file_index
            ),
            _PART,
        )

    def merge_appends(self) -> None:
        """Run tiered compaction, merging the latest eight append loads when they cover similar numbers of appends.

        Calling this after every append keeps both the number of loads and the write amplification logarithmic.
        """
        while (
            len(latest_loads := self._current()[-_LOADS_PER_MERGE:]) == _LOADS_PER_MERGE
        ):
            tiers = [
                int(math.log(load.number - load.first + 1, _LOADS_PER_MERGE))
                for load in latest_loads
            ]
            if tiers[0] > tiers[-1] or any(load.kind != _ADD for load in latest_loads):
                return
            df = self._laid_out(self._read(self._pieces(latest_loads)), rebalance=True)
            self._write(
                df, f"{_MERGED}{latest_loads[0].first:06d}", latest_loads[-1].tag
            )

    def superseded(self) -> list[str]:
        """Return the directories of replaced loads, replaced partitions and failed writes.

        They can be deleted once no reader uses them. Deleting a load also deletes its commit record, so keep the
        directories of loads that may still be retried.
        """
        active_loads = [load for load in self._current() if load.kind != _INHERITED]
        latest_number = active_loads[-1].number if active_loads else 0
        active_parts = set(self._pieces(active_loads))
        stale_partition_paths = [
            part.folder
            for load in active_loads
            for part in self._pieces([load])
            if part not in active_parts
        ]
        stale_load_paths = [
            load.folder
            for load in self._started()
            if load not in active_loads and load.number < latest_number
        ]
        return stale_load_paths + [
            path for path in stale_partition_paths if files.exists(self.spark, path)
        ]

    def expire(self) -> list[str]:
        """Delete the :meth:`superseded` directories written by this run, and return the rest without deleting them."""
        managed_folders = files.folders_of_run(self.spark)
        skipped_paths = []
        for path in self.superseded():
            if path in managed_folders:
                managed_folders.remove(path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _reader(self, storage_format: str) -> DataFrameReader:
        return self.spark.read.format(storage_format).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )

    def _read(self, parts: Sequence[_LoadPartition]) -> DataFrame:
        if not parts:
            return self.spec.empty(self.spark)
        paths_by_load, paths = defaultdict(list), []
        for part in parts:
            paths_by_load[part.load].append(part.folder)
        for load, partition_paths in paths_by_load.items():
            paths += (
                [load.folder]
                if len(partition_paths) == len(self._pieces([load]))
                else partition_paths
            )
        df = (
            self._reader(self.storage_format)
            .schema(self.spec.ddl)
            .option("basePath", self.path)
            .load(paths)
        )
        expected_count = sum(part.n_files for part in parts)
        actual_count = len(files.get_input_files(df))
        if actual_count != expected_count:
            raise UnreadableTableError(
                f"{self.spec.name} was stored as {expected_count} files, but {self.path} has {actual_count}."
            )
        return df.selectExpr(*self.spec.columns)

    def _read_inherited(self) -> DataFrame:
        """Read inherited data, validating its schema first because Spark would fill missing columns with nulls."""
        for log_dir, table_format in _LOG_DIR_TO_FORMAT.items():
            if table_format != self.inherited_format and files.exists(
                self.spark, f"{self.inherited}/{log_dir}"
            ):
                raise UnreadableTableError(
                    f"{self.inherited} is a {table_format} table, not {self.inherited_format}."
                )
        df = self._reader(self.inherited_format).load(self.inherited)
        missing_cols = set(self.spec.columns) - {name.lower() for name in df.columns}
        if missing_cols:
            raise SchemaMismatchError(
                f"{self.inherited} lacks the columns {sorted(missing_cols)} of {self.spec.name}."
            )
        if self.inherited_format in _FILE_FORMATS:
            df = (
                self._reader(self.inherited_format)
                .schema(self.spec.ddl)
                .load(self.inherited)
            )
        return df.to(self.spec.schema)

    def _write(
        self, df: DataFrame, kind: str, tag: str = "", cleared: Iterable[str] = ()
    ) -> None:
        next_number = max((load.number for load in self._started()), default=0) + 1
        load = self._parse(
            f"load={next_number:06d}-{kind}" + (f"-{tag}" if tag else "")
        )
        for partition in ("", *cleared):
            files.folders_of_run(self.spark).make(self._folder_of(load, partition))
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        sort_cols = [*partition_cols, *self.spec.cluster_by, *self.spec.sort_by]
        writer = (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            load.folder, self.storage_format, mode="append", partitionBy=partition_cols
        )
        files.write_text(
            self.spark,
            f"{load.folder}/{_FILE_COUNTS}",
            json.dumps(self._count_files(load, cleared)),
        )
        log.info("Stored %s", load.folder)

    def _laid_out(self, df: DataFrame, rebalance: bool = False) -> DataFrame:
        """Enforce the schema and repartition so each task writes few files and skewed days or keys span several tasks."""
        spec = self.spec
        df = spec.conform(df)
        partition_cols = [spec.partition_by] if spec.partition_by else []
        if spec.cluster_by:
            # Per-file overhead dominates for small partitions, so prevent coalescing when all tasks fit in one wave.
            fits_one_wave = (
                get_shuffle_partitions(self.spark)
                <= self.spark.sparkContext.defaultParallelism
            )
            num_partitions_arg = (
                [get_shuffle_partitions(self.spark)]
                if partition_cols and fits_one_wave
                else []
            )
            return df.repartitionByRange(
                *num_partitions_arg, *partition_cols, *spec.cluster_by, row_salt(df)
            )
        return (
            df.hint("rebalance", *partition_cols) if partition_cols or rebalance else df
        )

    def _own_pieces(self) -> list[_LoadPartition]:
        """Return the active load partitions, first copying any inherited data into the table."""
        if any(load.kind == _INHERITED for load in self._current()):
            self.consolidate()
        return self._pieces(self._current())

    def _pieces(self, loads: Iterable[_Load]) -> list[_LoadPartition]:
        """Return the non-empty partitions of ``loads``, excluding any overwritten by a later load in the sequence."""
        parts = []
        for load in loads:
            file_counts = self._file_counts(load)
            if load.kind == _PART:
                parts = [part for part in parts if part.partition not in file_counts]
            parts += [
                _LoadPartition(load, name, self._folder_of(load, name), n)
                for name, n in file_counts.items()
                if n
            ]
        return parts

    def _folder_of(self, load: _Load, partition: str) -> str:
        return (
            f"{load.folder}/{self.spec.partition_by}={partition}"
            if partition
            else load.folder
        )

    def _file_counts(self, load: _Load) -> dict[str, int]:
        if load not in self._noted:
            manifest = files.read_text(self.spark, f"{load.folder}/{_FILE_COUNTS}")
            self._noted[load] = (
                json.loads(manifest) if manifest else self._count_files(load)
            )
        return self._noted[load]

    def _count_files(
        self, load: _Load, cleared: Iterable[str] | None = None
    ) -> dict[str, int]:
        """Count the files in each partition. If ``cleared`` is omitted, infer it from empty partition directories."""
        file_paths = files.get_input_files(
            files.list_data_files(self.spark, [load.folder])
        )
        if not self.spec.partition_by:
            return {"": len(file_paths)}
        if cleared is None:
            cleared = [
                name.partition("=")[2]
                for name in files.list_names(self.spark, load.folder)
                if "=" in name
            ]
        return dict.fromkeys(cleared, 0) | Counter(
            path.split("/")[-2].partition("=")[2] for path in file_paths
        )

    def _current(self) -> list[_Load]:
        """Return the latest full or inherited load and later changes, oldest first, without accessing superseded loads."""
        active_loads = []
        for load in reversed(self._started()):
            if (
                not active_loads or load.number < active_loads[-1].first
            ) and self._succeeded(load):
                active_loads.append(load)
        if self.inherited and not any(load.kind == _FULL for load in active_loads):
            active_loads.append(_Load(0, _INHERITED, "", self.inherited, first=0))
        return active_loads[::-1]

    def _succeeded(self, load: _Load) -> bool:
        return files.exists(self.spark, f"{load.folder}/_SUCCESS")

    def _started(self) -> list[_Load]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            self._parse(name) for name in names if not name.startswith((".", "_"))
        )

    def _parse(self, dir_name: str) -> _Load:
        match = _LOAD_FOLDER.fullmatch(dir_name)
        if not match:
            raise UnreadableTableError(
                f"{self.path}/{dir_name} is not a load of {self.spec.name}."
            )
        number, kind, merged_from, tag = match.groups()
        first_number = 0 if kind == _FULL else int(merged_from or number)
        return _Load(
            int(number),
            _ADD if merged_from else kind,
            tag or "",
            f"{self.path}/{dir_name}",
            first_number,
        )
