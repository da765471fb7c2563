"""Parquet tables with atomic, idempotent writes.

Every write goes to a new `revision=<number>-<kind>` folder and is committed once Spark writes its
`_SUCCESS` marker. As a result, partial writes are never visible to readers, a job can read the
table it is writing, and existing files are never modified or deleted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from docgrid import storage
from docgrid.operators.joins import collect_if_small
from docgrid.session import set_default_conf

APPEND = "append"
REPLACE = "replace"
FULL = "full"
COMPACTION_THRESHOLD = 8
# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
OPEN_PARTITIONS = 32
_SMALL_BYTES, _LARGE_BYTES = 1 << 20, 1 << 30
_REVISION_PREFIX = "revision="


def _list_revisions(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path}/{name}"
        for name in reversed(storage.list_child_names(spark, path))
        if name.startswith(_REVISION_PREFIX)
    ]


def _parse_revision_range(folder: str) -> tuple[int, int]:
    """Return a revision's number and the number of the oldest revision it covers."""
    *numbers, kind = folder.rpartition(_REVISION_PREFIX)[2].split("-")
    return int(numbers[0]), 0 if kind == FULL else int(numbers[-1])


def next_revision(spark: SparkSession, path: str, kind: str) -> str:
    """Return the folder for the next write, numbered after all existing revisions, committed or not."""
    latest, _ = next(map(_parse_revision_range, _list_revisions(spark, path)), (0, 0))
    return f"{path}/{_REVISION_PREFIX}{latest + 1:09d}-{kind}"


def live_revisions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the folders of committed revisions that have not been superseded, newest first."""
    oldest_covered = float("inf")
    for folder in _list_revisions(spark, path):
        if _parse_revision_range(folder)[0] < oldest_covered and storage.exists(
            spark, f"{folder}/_SUCCESS"
        ):
            _, oldest_covered = _parse_revision_range(folder)
            yield folder


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table that supports a single writer at a time.

    `key` identifies a group of rows written or replaced as a unit, such as a document; it need not be unique.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table, inferring its schema, key and partitioning from its files."""
        df = spark.read.option("basePath", path).parquet(*live_revisions(spark, path))
        key = tuple(
            name for field in df.schema for name in field.metadata.get("table_key", ())
        )
        partition_by = tuple(df.columns[df.columns.index("revision") + 1 :])
        return cls(
            spark, path, df.drop("_removed", "revision").schema, key, partition_by
        )

    def exists(self) -> bool:
        return any(live_revisions(self.spark, self.path))

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in the returned DataFrame."""
        return (
            self._merged(*live_revisions(self.spark, self.path))
            .filter("_removed is null")
            .select(self._columns)
        )

    def append(
        self, df: DataFrame, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Insert and return the rows whose key does not exist yet, creating the table if needed.

        `prefilter` optionally restricts the existing rows to those that could share a key with `df`.
        """
        if self.exists():
            existing_keys = (
                (prefilter(self.read()) if prefilter else self.read())
                .select(*self.key)
                .dropna()
                .distinct()
            )
            # Check for a small or empty key set up front; AQE would only detect it after shuffling all new rows.
            if (collected_keys := collect_if_small(existing_keys)) is None:
                df = df.join(storage.stage(existing_keys), list(self.key), "left_anti")
            elif collected_keys.num_rows:
                keys_df = self.spark.createDataFrame(
                    collected_keys, existing_keys.schema
                )
                df = df.join(broadcast(keys_df), list(self.key), "left_anti")
        return self.insert(df)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert rows and return them as written. The caller must ensure that their keys are new."""
        return self._write(df.select(self._columns), APPEND)

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert `df`, replacing all existing rows for each of its keys. Any `keys` with no new rows are deleted."""
        df = df.select(self._columns)
        if keys is not None and self.exists():
            df = df.unionByName(
                keys.select(*self.key, lit(True).alias("_removed")),
                allowMissingColumns=True,
            )
        self._write(df, REPLACE)

    def remove(self, keys: DataFrame) -> None:
        self.replace(self._scan(), keys.select(*self.key).distinct())

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as written."""
        return self._write(df.select(self._columns), FULL)

    def compact(self) -> None:
        """Compact all revisions into one with evenly sized files; older revisions are no longer read."""
        self.publish(self.read().hint("rebalance", *self.partition_by))

    @property
    def _columns(self) -> list[str]:
        """Backtick-quoted column names, since names taken from documents can contain any character."""
        return [f"`{name.replace('`', '``')}`" for name in self.schema.names]

    def _merged(self, *folders: str) -> DataFrame:
        """Merge the given revisions, keeping the rows and tombstones not replaced by a later one."""
        df = self._scan(*folders)
        if replace_folders := [
            folder for folder in folders[:-1] if folder.endswith(REPLACE)
        ]:
            replaced_keys = (
                self._scan(*replace_folders).select(*self.key, "revision").distinct()
            )
            key_conditions = [df[name] == replaced_keys[name] for name in self.key]
            df = df.join(
                replaced_keys,
                [*key_conditions, df.revision < replaced_keys.revision],
                "left_anti",
            )
        return df.drop("revision")

    def _write(self, df: DataFrame, kind: str) -> DataFrame:
        folder = next_revision(self.spark, self.path, kind)
        df = df.withMetadata(self.key[0], {"table_key": self.key}) if self.key else df
        if self.partition_by:
            set_default_conf(
                df.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                OPEN_PARTITIONS,
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*self.partition_by).parquet(folder)
        if _parse_revision_range(folder)[0] % COMPACTION_THRESHOLD == 0:
            self._fold_newest()
        return self._scan(folder).select(self._columns)

    def _fold_newest(self) -> None:
        """Compact the latest small revisions, stopping at the first much larger one.

        This keeps the number of live revisions low while limiting write amplification.
        """
        folders, total_bytes = [], _SMALL_BYTES
        for folder in live_revisions(self.spark, self.path):
            _, size_bytes = storage.count_files_and_bytes(self.spark, folder)
            if size_bytes > _LARGE_BYTES or (folders and size_bytes > 2 * total_bytes):
                break
            folders, total_bytes = [*folders, folder], total_bytes + size_bytes
        if len(folders) > 1:
            kind = (
                REPLACE
                if any(folder.endswith(REPLACE) for folder in folders)
                else APPEND
            )
            self._write(
                self._merged(*folders).hint("rebalance", *self.partition_by),
                f"{_parse_revision_range(folders[-1])[1]}-{kind}",
            )

    def _scan(self, *folders: str) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("revision", "string")
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
