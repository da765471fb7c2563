"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docgrid.defaults import CELLS, HEADER_CELLS, TOTALS


def string_columns(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in names)


_REGION_SETTINGS_SCHEMA = ", ".join(
    f"{region}_areas array<string>, {region}_columns array<string>, {region}_fix boolean, "
    f"{region}_flavor string, {region}_pages string"
    for region in ("header", "main", "small")
)

_RULES_SCHEMA = (
    "rule_key string, name string, flavor string, pages string, strip_text string, password string, "
    f"small_sanitize boolean, {_REGION_SETTINGS_SCHEMA}"
)
_FILES_SCHEMA = "file_id bigint, file_name string, modified_at timestamp_ntz, rule_key string, content binary"

SCHEMAS = {
    "queue_messages": (
        "receipt_handle string, message_id string, body string, sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "queue_acks": "receipt_handle string, acked_at timestamp_ntz",
    "bucket_objects": (
        "doc_id bigint, object_key string, size_bytes bigint, uploaded_at timestamp_ntz, uploader string, "
        "rule_key string"
    ),
    "page_texts": "doc_id bigint, page int, text string",
    "text_fragments": "doc_id bigint, page int, seq int, x0 double, x1 double, y0 double, text string",
    "ruling_lines": "doc_id bigint, page int, seq int, x0 double, y0 double, x1 double, y1 double",
    "pdf_files": _FILES_SCHEMA,
    "ruled_files": _FILES_SCHEMA,
    "extraction_rules": _RULES_SCHEMA,
    "ruled_rules": _RULES_SCHEMA,
    "target_columns": "target_table string, column_name string, required boolean",
    "stored_trades": f"load_id bigint, row_no int, {string_columns(CELLS)}, insertion_date timestamp_ntz",
    "stored_summaries": (
        f"load_id bigint, row_no int, {string_columns(TOTALS + HEADER_CELLS)}, insertion_date timestamp_ntz"
    ),
    "layout_labels": "doc_id bigint, layout string, fold string",
}


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from `<folder>/<name>.parquet`, which can be a Parquet file or directory."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def on_all_cores(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning if it has fewer partitions than cores."""
        df = self[name]
        n_cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
