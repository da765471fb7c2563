"""The output warehouse and the definitions of tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docgrid.sinks.table import Table
from docgrid.storage import new_scratch_path


class Warehouse:
    """Stores one folder per table under `root`, which defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: tuple[str, ...] = (),
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(self.spark, f"{self.root}/{name}", schema, key, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of an existing table."""
        return Table.open(self.spark, f"{self.root}/{name}").read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and return the rows as written."""
        return self.table(name, df.schema).publish(df)

    def progress_folder(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/_progress/{query_name}"

    @property
    def pdf_text(self) -> Table:
        """Cells extracted by the text path."""
        return self.table(
            "pdf_text",
            "doc_id bigint, row_no int, col_idx int, name string, value string",
            ("doc_id",),
        )

    @property
    def targets(self) -> Table:
        """Cells extracted by the table path, partitioned by target table."""
        schema = """
            doc_id bigint, region string, row_no int, origin string, col_idx int, target_table string,
            name string, value string, insertion_date timestamp_ntz
        """
        return self.table(
            "targets", schema, ("doc_id", "target_table"), ("target_table",)
        )

    @property
    def loaded_documents(self) -> Table:
        """The outcome of each document's latest load attempt, recorded once all of its rows are stored."""
        schema = """
            doc_id bigint, outcome string, text_rows bigint, main_rows bigint, small_rows bigint,
            decode_status string, reason string
        """
        return self.table("loaded_documents", schema, ("doc_id",))

    @property
    def deliveries(self) -> Table:
        """The log of acknowledged queue deliveries."""
        schema = """
            receipt_handle string, message_id string, object_key string, doc_id bigint, outcome string,
            text_rows bigint, main_rows bigint, small_rows bigint
        """
        return self.table("deliveries", schema, ("receipt_handle",))

    @property
    def quarantined_deliveries(self) -> Table:
        schema = "receipt_handle string, message_id string, body string, received_at timestamp_ntz, reason string"
        return self.table("quarantined_deliveries", schema, ("receipt_handle",))

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table, which has one row per document and failed stage."""
        schema = "doc_id bigint, stage string, object_key string, reason string, detail string"
        return self.table(f"quarantined_{name}", schema, ("doc_id",))
