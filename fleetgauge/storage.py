"""Parquet tables in shared storage: scratch results that truncate lineage, and the tables that jobs maintain.

Files are never overwritten. Overwriting plain Parquet in place is not atomic, so a job that failed midway would
leave a table empty; every write goes to a new folder instead. Only a job's own scratch results are ever deleted.
"""

import copy
import hashlib
import json
import re
import tempfile
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Number of same-generation folders that triggers compaction into one folder of the next generation.
MERGE_WIDTH = 16

# Read and write options for Zstandard-compressed text. At this level the match window is 4 MB, versus 32 kB for
# gzip. Parquet's codec ships with Spark, whereas Hadoop's requires a native library.
_ZSTD_CODEC = "org.apache.parquet.hadoop.codec.ZstandardCodec"
TEXT_COMPRESSION_OPTIONS = {
    "compression": _ZSTD_CODEC,
    "io.compression.codecs": _ZSTD_CODEC,
    "parquet.compression.codec.zstd.level": "9",
}

_FEW_PARTITIONS = 8
# Managed folder names encode the store version that added them and, if compacted, their generation.
_MANAGED_FOLDER_PATTERN = re.compile(
    r"\w+/(?P<version>\d{12})-[0-9a-f]{32}(?:-(?P<generation>\d+))?"
)

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders to discard", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/fleetgauge/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    if _scratch_folders.get() is not None:
        _scratch_folders.get().append(folder)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the aggregate ``metrics`` observed in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized, metrics["rows_written"]


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created inside the block.

    Long-running services wrap each cycle in this to keep scratch usage bounded.
    """
    created_folders: list[str] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_folders):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repartition_for_write(rows: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows for a partitioned write: small partitions get one file and large ones are split across tasks."""
    return rows.withColumn("_part", partition).hint("rebalance", "_part").drop("_part")


class Store:
    """A folder of named tables with atomic multi-table commits.

    A small JSON manifest lists each table's folders, along with ``marks``: progress metadata such as a load cursor
    or the last streaming batch. Changes are made inside ``transaction``, which commits by writing the next
    manifest, so data and progress metadata always stay consistent. A store supports only one writer job
    at a time.

    A table may be partitioned by an integer expression, such as the start of a row's day. Partitions can be
    read and replaced independently.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._file_system(root)
        self.root = self._qualified(root)
        self.version, manifest = self._newest_manifest()
        self._tables: dict[str, dict] = manifest["tables"]
        self.marks: dict = manifest["marks"]
        self._open_transactions = 0

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Store":
        """Create an empty scratch store in shared storage."""
        return cls(spark, scratch_folder(spark, prefix))

    def reopen(self) -> "Store":
        """Return a new instance at the latest committed version, including commits by other instances."""
        return Store(self.spark, self.root)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit any changes made in the block, or roll them back if it raises. Transactions may be nested."""
        snapshot = copy.deepcopy((self._tables, self.marks))
        self._open_transactions += 1
        try:
            yield
            if self._open_transactions == 1 and (self._tables, self.marks) != snapshot:
                self._commit()
        except BaseException:
            self._tables, self.marks = snapshot
            raise
        finally:
            self._open_transactions -= 1

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def partitions(self, name: str) -> list[int]:
        return sorted(
            {partition for partition, _ in self._entries(name) if partition is not None}
        )

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the folder paths of a table, optionally limited to ``partitions``."""
        selected = (
            folder
            for part, folder in self._entries(name)
            if partitions is None or part in partitions
        )
        return list(map(self._absolute, selected))

    def fingerprints(self, name: str) -> dict[str, str]:
        """Return a short hash of each partition's folder paths, to save in ``marks`` for ``changed_partitions``."""
        digests = defaultdict(hashlib.sha256)
        for partition, folder in self._entries(name):
            digests[json.dumps(partition)].update(self._absolute(folder).encode())
        return {
            partition: digest.hexdigest()[:16] for partition, digest in digests.items()
        }

    def changed_partitions(
        self, name: str, previous: Mapping[str, str] | None
    ) -> list[int] | None:
        """Return the partitions whose fingerprints differ from ``previous``.

        ``None`` means all partitions: either there are no previous fingerprints or unpartitioned data has changed.
        """
        changed = {
            json.loads(partition)
            for partition, _ in self.fingerprints(name).items()
            ^ (previous or {}).items()
        }
        return None if previous is None or None in changed else sorted(changed)

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a snapshot of a table. Later changes do not affect the result.

        If ``schema`` is given, a missing table reads as empty.
        """
        return self.spark.read.schema(schema or self.schema(name)).parquet(
            *self.folders(name, partitions)
        )

    def read_since(self, name: str, version: int) -> DataFrame:
        """Read the rows written to a table after the given store ``version``."""
        new_folders = [
            self._absolute(folder)
            for _, folder in self._entries(name)
            if _parse_folder_number(folder, "version") > version
        ]
        return self.spark.read.schema(self.schema(name)).parquet(*new_folders)

    def schema(self, name: str) -> StructType:
        if name not in self._tables:
            raise LookupError(f"{self.root} has no table {name}")
        return StructType.fromJson(self._tables[name]["schema"])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. Returns the appended rows, read back from storage."""
        return self._write_folder(name, rows, None)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows``, which may be derived from the same table."""
        self.drop(name)
        return self.append(name, rows)

    def append_partitions(
        self, name: str, rows: DataFrame, partition: Column
    ) -> list[int]:
        """Append rows to a partitioned table without a shuffle. Returns the partitions written."""
        folder = self._new_folder(name)
        rows.withColumn("_part", partition).write.partitionBy("_part").parquet(
            f"{self.root}/{folder}"
        )
        entries = self._partitions_in(folder)
        self._register(name, rows.schema, entries)
        return sorted(partition for partition, _ in entries)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition: Column,
        partitions: Collection[int] | None,
    ) -> None:
        """Replace ``partitions`` (all if ``None``) with ``rows``. Any that receive no rows become empty."""
        self.drop(name, partitions)
        # Rebalance when there are many partitions, or every task would write a small file to each one.
        skip_rebalance = partitions is not None and len(partitions) <= _FEW_PARTITIONS
        self.append_partitions(
            name,
            rows if skip_rebalance else repartition_for_write(rows, partition),
            partition,
        )

    def replace_partition(
        self, name: str, rows: DataFrame, partition: int | str
    ) -> DataFrame:
        """Replace a single partition's contents with ``rows``."""
        self.drop(name, [partition])
        return self._write_folder(name, rows, partition)

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition: Column,
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``destination``, in one pass and without a shuffle.

        ``columns_by_table`` lists each table's columns. Returns the rows appended to each table.
        """
        folder = self._new_folder(next(iter(columns_by_table)))
        routed = rows.withColumns({"_table": destination, "_part": partition})
        routed.write.partitionBy("_table", "_part").parquet(f"{self.root}/{folder}")
        return {
            name: self._add(
                name,
                rows.select(*columns).schema,
                self._partitions_in(f"{folder}/_table={name}"),
            )
            for name, columns in columns_by_table.items()
        }

    def append_text(
        self, name: str, lines: DataFrame, *, compressed: bool = False
    ) -> None:
        """Append a single string column as UTF-8 text files. Use ``folders`` to locate them.

        To read a table with ``compressed`` files, pass ``TEXT_COMPRESSION_OPTIONS`` to the reader.
        """
        options = TEXT_COMPRESSION_OPTIONS if compressed else {}
        self._write_folder(name, lines, None, "text", **options)
        if compressed:
            self._tables[name]["compressed"] = True

    def merge_small_folders(
        self,
        name: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition: Column | None = None,
    ) -> None:
        """Compact a table's small folders, applying ``combine`` to the merged rows. Call after each append.

        Only folders of the same generation are merged, so both the folder count and the write amplification
        grow logarithmically with the number of appends.
        """
        for generation in count():
            candidates = [
                entry
                for entry in self._entries(name)
                if _parse_folder_number(entry[1], "generation") == generation
            ]
            folder_counts = Counter(part for part, _ in candidates)
            to_compact = [
                entry for entry in candidates if folder_counts[entry[0]] >= MERGE_WIDTH
            ]
            if not to_compact:
                return
            table, folder = (
                self._tables[name],
                f"{self._new_folder(name)}-{generation + 1}",
            )
            file_format = table.get("format", "parquet")
            target = self._absolute(folder)
            sources = [self._absolute(source) for _, source in to_compact]
            options = TEXT_COMPRESSION_OPTIONS if table.get("compressed") else {}
            rows = combine(
                self.spark.read.load(sources, file_format, self.schema(name), **options)
            )
            if options:
                # Avoid a shuffle: it would write the text nearly uncompressed and separate similar lines.
                rows.write.save(target, file_format, **options)
            elif partition is None:
                rows.hint("rebalance").write.save(target, file_format)
            else:
                repartition_for_write(rows, partition).withColumn(
                    "_part", partition
                ).write.parquet(target, partitionBy="_part")
            compacted = (
                [[None, folder]] if partition is None else self._partitions_in(folder)
            )
            table["folders"] = [
                entry for entry in table["folders"] if entry not in to_compact
            ] + compacted

    def write_note(self, relative_path: str, text: str) -> str:
        """Create a small text file inside the store and return its path."""
        stream = self._files.create(self._path(self._absolute(relative_path)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._absolute(relative_path)

    def link(self, name: str, folders: Sequence[str], schema: StructType) -> None:
        """Register external Parquet folders as a table's contents, without copying or modifying them."""
        self.drop(name)
        self._register(
            name, schema, [[None, self._qualified(folder)] for folder in folders]
        )

    def share(self, source: "Store", names: Sequence[str]) -> None:
        """Shallow-clone the current state of the named tables from ``source``, without copying data."""
        for name in names:
            entries = [
                [entry[0], folder]
                for entry, folder in zip(source._entries(name), source.folders(name))
            ]
            self._tables[name] = {**source._tables[name], "folders": entries}

    def drop(self, name: str, partitions: Collection[int | str] | None = None) -> None:
        """Remove a table, or the given partitions, from the manifest. Data files are not deleted."""
        if partitions is None:
            self._tables.pop(name, None)
        elif name in self._tables:
            self._tables[name]["folders"] = [
                entry for entry in self._entries(name) if entry[0] not in partitions
            ]

    def _commit(self) -> None:
        manifest = json.dumps({"tables": self._tables, "marks": self.marks})
        temp_path = self._path(
            self.write_note(f"_manifests/{uuid.uuid4().hex}.draft", manifest)
        )
        final_path = self._manifest(self.version + 1)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"another job has committed to {self.root} since it was opened"
            )
        self.version += 1

    def _entries(self, name: str) -> list[list]:
        return self._tables[name]["folders"] if name in self._tables else []

    def _register(
        self,
        name: str,
        schema: StructType,
        entries: list[list],
        file_format: str = "parquet",
    ) -> None:
        folders = self._entries(name) + entries
        self._tables.setdefault(name, {}).update(
            schema=schema.jsonValue(), format=file_format, folders=folders
        )

    def _add(
        self,
        name: str,
        schema: StructType,
        entries: list[list],
        file_format: str = "parquet",
    ) -> DataFrame:
        self._register(name, schema, entries, file_format)
        return self.spark.read.load(
            [self._absolute(folder) for _, folder in entries], file_format, schema
        )

    def _write_folder(
        self,
        name: str,
        rows: DataFrame,
        partition: int | str | None,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Write ``rows`` to a new folder and add it to the manifest unless it is empty."""
        folder = self._new_folder(name)
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.save(
            self._absolute(folder), file_format, **options
        )
        return self._add(
            name,
            rows.schema,
            [[partition, folder]] if observation.get["rows"] else [],
            file_format,
        )

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1:012d}-{uuid.uuid4().hex}"

    def _absolute(self, folder: str) -> str:
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _partitions_in(self, folder: str) -> list[list]:
        path = self._path(f"{self.root}/{folder}")
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        names = [status.getPath().getName() for status in statuses]
        return [
            [int(n.removeprefix("_part=")), f"{folder}/{n}"]
            for n in names
            if n.startswith("_part=")
        ]

    def _file_system(self, folder: str):
        return self._path(folder).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _qualified(self, folder: str) -> str:
        return self._file_system(folder).makeQualified(self._path(folder)).toString()

    def _manifest(self, version: int):
        return self._path(f"{self.root}/_manifests/{version:012d}.json")

    def _newest_manifest(self) -> tuple[int, dict]:
        """Return the latest version and manifest. Versions are contiguous, so exponential search avoids a listing."""
        version, step = 0, 1
        while self._files.exists(self._manifest(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._files.exists(self._manifest(version + step)):
                version += step
        if not version:
            return 0, {"tables": {}, "marks": {}}
        stream = self._files.open(self._manifest(version))
        try:
            return version, json.loads(stream.readAllBytes())
        finally:
            stream.close()


def _parse_folder_number(folder: str, group_name: str) -> int:
    """Parse the ``version`` or ``generation`` from a folder name. Returns 0 if absent, as for linked folders."""
    match = _MANAGED_FOLDER_PATTERN.match(folder)
    return int(match[group_name] or 0) if match else 0
