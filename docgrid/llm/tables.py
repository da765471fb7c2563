"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from docgrid.llm.batches import limit_arrow_batch_size
from docgrid.storage import count_files_and_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SMALL_TABLE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet`, repartitioning small tables that would otherwise leave cores idle."""
    limit_arrow_batch_size(spark)
    path = f"{data_dir}/{table_name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    n_files, n_bytes = count_files_and_bytes(spark, path)
    return (
        df.repartition(parallelism, df.columns[0])
        if n_files < parallelism and n_bytes < SMALL_TABLE_BYTES
        else df
    )
