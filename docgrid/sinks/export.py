"""Lossless CSV exports partitioned by month.

Each export writes a new revision under the export folder, with one partition per month. A month is
read from the latest committed revision that contains it, so a new export atomically overwrites the
months it contains and leaves the others unchanged.

External tools can use the manifests instead of resolving revisions. Every export ends by writing a
new file under `_manifests` that lists the current files of all months, one relative path per line.
The manifest whose name sorts last is the current one.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, year
from pyspark.sql.types import StructType

from docgrid import storage
from docgrid.sinks.table import REPLACE, live_revisions, next_revision

MONTH_COLUMN = "export_month"

# Multiline CSV is not splittable, so each file is read by a single task. Cap the file size accordingly.
ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting. Null is written as an unquoted empty field and '' as a quoted one.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_monthly_export(df: DataFrame, time_column: str, folder: str) -> None:
    """Write `df` as CSV, partitioned by the month of `time_column`. Large months are split across tasks."""
    month = format_string("%04d-%02d", year(time_column), F.month(time_column))
    spark = df.sparkSession
    revision = next_revision(df.sparkSession, folder, REPLACE)
    writer = (
        df.withColumn(MONTH_COLUMN, month)
        .hint("rebalance", MONTH_COLUMN)
        .write.partitionBy(MONTH_COLUMN)
    )
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(revision)
    manifest_lines = (
        f"{path.removeprefix(f'{folder}/')}/{name}\n"
        for _, path in sorted(get_month_folders(spark, folder).items())
        for name in storage.list_child_names(spark, path)
        if name.endswith(".csv")
    )
    storage.write_text(
        spark,
        f"{folder}/_manifests/{revision.rpartition('=')[2]}.txt",
        "".join(manifest_lines),
    )


def get_month_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each month to the partition folder that holds its current files."""
    month_folders: dict[str, str] = {}
    for revision in live_revisions(spark, folder):
        for name in storage.list_child_names(spark, revision):
            if name.startswith(f"{MONTH_COLUMN}="):
                month_folders.setdefault(name.partition("=")[2], f"{revision}/{name}")
    return month_folders


def read_monthly_export(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the exported rows, with the export month as the first column."""
    folders = list(get_month_folders(spark, folder).values())
    # Spark reads an empty field as `nullValue`, so a sentinel that matches no value keeps '' distinct from null.
    options = {
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
        "basePath": folder,
    }
    reader = spark.read.schema(
        StructType(list(schema)).add(MONTH_COLUMN, "string")
    ).options(**options, **_CSV_OPTIONS)
    return reader.csv(folders).select(MONTH_COLUMN, *schema.names)
