"""File source backed by a folder of raw files. Listing, reads, writes and moves run on the executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from errno import ENAMETOOLONG
from functools import cached_property
from posixpath import dirname
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, xxhash64

from docgrid import storage
from docgrid.operators.tasks import flat_map

# Columns that uniquely identify an upload.
UPLOAD_KEYS = ("path", "size_bytes", "modified_ns")
UPLOAD_SCHEMA = "path string, size_bytes bigint, modified_ns bigint"

# Unpacked files are hash-partitioned into subfolders so they can be listed in parallel.
_SUBFOLDERS = 32

# Matches checksum files and in-progress uploads: hidden files without a .pdf extension.
_IGNORED_FILE_PATTERN = r"(?i)(^|/)\.[^/]*+(?<!\.pdf)\z"
# Matches path traversal and invalid file names.
_UNSAFE_NAME_PATTERN = r"(^|/)\.{0,2}(/|\z)|\x00"


@dataclass(frozen=True)
class _TaskFileSystem:
    """PyArrow file system rooted at a Hadoop-qualified path, initialized lazily once per task."""

    root: str

    @cached_property
    def system(self) -> fs.FileSystem:
        if self.root.startswith("file:"):
            return fs.SubTreeFileSystem(
                self.root.removeprefix("file:"), fs.LocalFileSystem()
            )
        file_system, path = fs.FileSystem.from_uri(
            self.root.replace("s3a://", "s3://", 1)
        )
        return fs.SubTreeFileSystem(path, file_system)

    def upload_at(self, path: str) -> list[tuple]:
        """Return a list with the `UPLOAD_KEYS` tuple of the file at `path`, or an empty list if there is none."""
        try:
            file_info = self.system.get_file_info(path)
        except OSError as error:
            if error.errno != ENAMETOOLONG:
                raise
            return []
        return [(path, file_info.size, file_info.mtime_ns)] if file_info.is_file else []


def _run_in_tasks(df: DataFrame, action: Callable[..., None]) -> None:
    """Call `action` with each row's values on the executors. It must be idempotent because tasks can be retried."""
    flat_map(df, lambda *values: action(*values) or (), "nothing int").write.format(
        "noop"
    ).mode("append").save()


@dataclass(frozen=True)
class DropFolder:
    """A folder of input files. Listings skip hidden files (names starting with '.') unless they end in '.pdf'.

    A file named `<number>--<anything>` uses that number as its `file_id`; other files use a hash of their path,
    size and modification time. A file's rule is resolved from `file_rules` (file_name, rule_key), then `rule_key`,
    then `catalog`, which holds the paths and metadata of files unpacked from a table.
    """

    spark: SparkSession
    location: str
    rule_key: str | None = None
    file_rules: DataFrame | None = None
    catalog: DataFrame | None = None

    @property
    def root(self) -> str:
        return storage.qualify_path(self.spark, self.location)

    @classmethod
    def unpack(cls, files_df: DataFrame, rule_key: str | None = None) -> "DropFolder":
        """Write the files stored in a table to a new scratch folder on shared storage."""
        name_expr = "right(regexp_replace(file_name, '[^A-Za-z0-9.]', '-'), 100)"
        path_expr = f"pmod(xxhash64(file_id), {_SUBFOLDERS}) || '/' || file_id || '--' || {name_expr} as path"
        spark = files_df.sparkSession
        files_df = files_df.selectExpr("*", path_expr)
        folder = cls(
            spark,
            storage.new_scratch_path(spark, "files"),
            rule_key,
            catalog=files_df.drop("content"),
        )
        storage.make_folder(spark, folder.location)
        task_fs = _TaskFileSystem(folder.root)

        def write_file(path: str, content: bytes) -> None:
            task_fs.system.create_dir(dirname(path))
            with task_fs.system.open_output_stream(path, compression=None) as file:
                file.write(content)

        _run_in_tasks(files_df.select("path", "content"), write_file)
        return folder

    def listing(self) -> DataFrame:
        """Return (file_id, file_name, rule_key, *UPLOAD_KEYS) for every file, with `path` relative to the folder."""
        task_fs = _TaskFileSystem(self.root)
        schema = f"{UPLOAD_SCHEMA}, is_file boolean"

        def list_entries(
            path: str, size_bytes: int | None, modified_ns: int | None, is_file: bool
        ) -> Iterable[tuple]:
            if is_file:
                return [(path, size_bytes, modified_ns, True)]
            entries = task_fs.system.get_file_info(
                fs.FileSelector(path, recursive=bool(path), allow_not_found=True)
            )
            return (
                (entry.path, entry.size, entry.mtime_ns, entry.is_file)
                for entry in entries
            )

        top_level_df = flat_map(
            self.spark.sql("select '', 0L as size_bytes, 0L as modified_ns, false"),
            list_entries,
            schema,
        )
        entries_df = flat_map(self._spread(top_level_df), list_entries, schema)
        return self._described(
            entries_df.filter(
                col("is_file") & ~col("path").rlike(_IGNORED_FILE_PATTERN)
            )
        )

    def find(self, names_df: DataFrame) -> DataFrame:
        """Look up the latest upload per distinct `file_name` without listing the folder. Same schema as `listing`."""
        if self.catalog is None:
            paths_df = names_df.selectExpr("file_name as path").filter(
                ~col("path").rlike(_UNSAFE_NAME_PATTERN)
            )
        else:
            latest_path = expr("max_by(path, (modified_at, file_id)) as path")
            paths_df = (
                self.catalog.join(names_df, "file_name", "left_semi")
                .groupBy("file_name")
                .agg(latest_path)
                .select("path")
            )
        return self._described(
            flat_map(
                self._spread(paths_df),
                _TaskFileSystem(self.root).upload_at,
                UPLOAD_SCHEMA,
            )
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Return (file_id, content) for the listed files, skipping any removed or re-uploaded since the listing."""
        task_fs = _TaskFileSystem(self.root)

        def read_file(file_id: int, *upload_key) -> Iterator[tuple]:
            if upload_key in task_fs.upload_at(upload_key[0]):
                with task_fs.system.open_input_stream(
                    upload_key[0], compression=None
                ) as file:
                    yield file_id, file.read()

        return flat_map(
            self._spread(listing_df.select("file_id", *UPLOAD_KEYS)),
            read_file,
            "file_id bigint, content binary",
        )

    def archive(self, listing_df: DataFrame) -> None:
        """Move listed files to a new folder under `<folder>-archive`. Skips re-uploaded files and never overwrites."""
        parent, _, folder_name = self.root.rpartition("/")
        task_fs = _TaskFileSystem(self.root)
        parent_fs = _TaskFileSystem(parent + "/")
        archive_dir = f"{folder_name}-archive/{uuid4().hex}"

        def move_file(*upload_key) -> None:
            if upload_key in task_fs.upload_at(path := upload_key[0]):
                parent_fs.system.create_dir(dirname(f"{archive_dir}/{path}"))
                parent_fs.system.move(f"{folder_name}/{path}", f"{archive_dir}/{path}")

        _run_in_tasks(self._spread(listing_df.select(*UPLOAD_KEYS)), move_file)

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.spark.sparkContext.defaultParallelism, "path")

    def _described(self, uploads_df: DataFrame) -> DataFrame:
        if self.catalog is None:
            id_from_name = regexp_extract(
                "path", r"(?:^|/)(-?[0-9]+)--[^/]*\z", 1
            ).try_cast("bigint")
            uploads_df = uploads_df.selectExpr(
                "*", "path as file_name", "string(null) as rule_key"
            )
            uploads_df = uploads_df.withColumn(
                "file_id", coalesce(id_from_name, xxhash64(*UPLOAD_KEYS))
            )
        else:
            uploads_df = uploads_df.join(self.catalog, "path")
        rule = coalesce(lit(self.rule_key), "rule_key")
        if self.file_rules is not None:
            overrides_df = self.file_rules.groupBy("file_name").agg(
                F.max("rule_key").alias("own_rule")
            )
            uploads_df = uploads_df.join(overrides_df, "file_name", "left")
            rule = coalesce("own_rule", rule)
        return uploads_df.select(
            "file_id", "file_name", rule.alias("rule_key"), *UPLOAD_KEYS
        )
