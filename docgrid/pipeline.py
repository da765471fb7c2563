"""Run text and table extraction on a collection of documents and load the results into the warehouse."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, sha2, struct

from docgrid.defaults import CELLS, TRADES_TABLE
from docgrid.operators import grid, notifications, outcomes, pdf, regions, sections
from docgrid.operators.blocks import page_block
from docgrid.operators.joins import KeySet
from docgrid.operators.lattice import ruled_page_tables
from docgrid.operators.rules import assign_rules, compile_rules, only_areas
from docgrid.session import run_concurrently
from docgrid.sinks.cells import CellTables
from docgrid.sinks.warehouse import Warehouse
from docgrid.sinks.wide import WideTables
from docgrid.sources.folder import DropFolder
from docgrid.sources.tables import Inputs
from docgrid.storage import stage

ROW_COUNTS = ["text_rows", "main_rows", "small_rows"]
_OUTCOME_COLUMNS = ["outcome", *ROW_COUNTS, "decode_status", "reason"]

Sink = CellTables | WideTables


@dataclass(frozen=True)
class Collection:
    """Documents, their decoded pages and the compiled extraction rules.

    `objects` has doc_id, object_key, size_bytes, rule_key and `why_unreadable`, the reason to report
    if the document has no pages. Without `ruling_lines`, regions of the lattice flavor are skipped.
    """

    objects: DataFrame
    page_texts: DataFrame
    fragments: DataFrame
    rules: DataFrame | None
    ruling_lines: DataFrame | None = None

    @classmethod
    def of_bucket(
        cls,
        spark: SparkSession,
        data_dir: str,
        rules: DataFrame | None = None,
        lattice: bool = False,
    ) -> "Collection":
        """Build a collection of the bucket's documents, using the stored extraction rules unless `rules` is given."""
        inputs = Inputs(spark, data_dir)
        compiled_rules = compile_rules(
            inputs["extraction_rules"] if rules is None else rules
        )
        unreadable_reason = expr("if(size_bytes = 0, 'zero_bytes', 'undecoded')")
        objects = inputs["bucket_objects"].withColumn(
            "why_unreadable", unreadable_reason
        )
        lines = inputs["ruling_lines"] if lattice else None
        return cls(
            objects,
            inputs["page_texts"],
            inputs["text_fragments"],
            compiled_rules,
            lines,
        )

    def find(self, keys: DataFrame) -> DataFrame:
        """Inner join the objects to `keys`, whose `object_key` values must be distinct."""
        return self.objects.join(keys, "object_key")

    def open(self, objects: DataFrame, doc_ids: KeySet) -> "Collection":
        """Filter to `objects`. Fragments and lines only need coarse pruning, as they are joined to the objects later."""
        lines = None if self.ruling_lines is None else doc_ids.narrow(self.ruling_lines)
        page_texts = doc_ids.restrict(self.page_texts, page_block())
        return Collection(
            objects, page_texts, doc_ids.prune(self.fragments), self.rules, lines
        )

    def only_areas(self, condition: str) -> "Collection":
        """Return a copy whose rules keep only the areas (aliased `a`) that match the SQL condition."""
        return replace(self, rules=only_areas(self.rules, condition))

    def section_parts(self) -> DataFrame:
        return sections.section_parts(self.page_texts)

    def areas(self) -> DataFrame:
        return grid.document_areas(self.objects, self.fragments, self.rules)

    def ruled_tables(self) -> DataFrame:
        return ruled_page_tables(
            self.objects, self.ruling_lines, self.fragments, self.rules
        )

    def page_tables(self) -> DataFrame:
        tables = grid.page_tables(self.areas())
        return (
            tables
            if self.ruling_lines is None
            else tables.unionByName(self.ruled_tables())
        )

    def trades(self, run_date: date) -> DataFrame:
        """Return the rows for the default rule's trades table, in that table's schema."""
        header_condition = f"a.region = 'header' and array_contains(areas.target_table, '{TRADES_TABLE}')"
        tables = stage(
            self.only_areas(
                f"a.target_table = '{TRADES_TABLE}' or {header_condition}"
            ).page_tables()
        )
        return regions.wide_rows(
            regions.content_tables(tables),
            TRADES_TABLE,
            {name: name for name in CELLS},
            run_date,
        )

    def region_reports(self, tables: DataFrame | None = None) -> DataFrame:
        """Return one row per document with the status of its rule and of each region."""
        tables = self.page_tables() if tables is None else tables
        assigned = assign_rules(self.objects, self.rules)
        return regions.with_region_statuses(
            assigned, tables, lattice=self.ruling_lines is not None
        )

    def reports(
        self, parts: DataFrame | None = None, tables: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per document with its outcome and the statuses and row counts of both extraction paths.

        Precomputed section parts and page tables may be passed in.
        """
        widths = sections.row_widths(self.section_parts() if parts is None else parts)
        return outcomes.with_outcome(
            outcomes.with_text_status(self.region_reports(tables), widths)
        )


@dataclass(frozen=True)
class FileBucket:
    """Raw files in a folder, decoded on demand. Their `file_id` is used as `doc_id`."""

    folder: DropFolder
    rules: DataFrame | None = None
    decoder: pdf.Decoder | None = None
    lattice: bool = False

    def listing(self) -> DataFrame:
        """List all files as bucket objects."""
        return self._as_objects(self.folder.listing())

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up files by name and join them to `keys`, whose `object_key` values must be distinct."""
        return self._as_objects(
            self.folder.find(keys.selectExpr("object_key as file_name"))
        ).join(keys, "object_key")

    def open(self, objects: DataFrame, doc_ids: KeySet | None = None) -> Collection:
        """Read and decode only the given staged objects."""
        files = self.folder.read(objects.withColumnRenamed("doc_id", "file_id"))
        pages = pdf.decode_files(files, self.decoder).withColumnRenamed(
            "file_id", "doc_id"
        )
        statuses = pages.filter("page <= 1").selectExpr(
            "doc_id", "nullif(status, 'ok') as why_unreadable"
        )
        readable_pages = pages.filter("error is null")
        return Collection(
            stage(objects.join(statuses, "doc_id")),
            readable_pages.select("doc_id", "page", pdf.page_text()),
            pdf.explode_in_drawing_order(readable_pages, "doc_id", "pieces"),
            self.rules,
            (
                pdf.explode_in_drawing_order(readable_pages, "doc_id", "segments")
                if self.lattice
                else None
            ),
        )

    @staticmethod
    def _as_objects(files: DataFrame) -> DataFrame:
        return files.withColumnsRenamed(
            {"file_id": "doc_id", "file_name": "object_key"}
        )


def store_rows(
    collection: Collection, doc_ids: KeySet, sink: Sink, is_stale: Column | None = None
) -> DataFrame:
    """Run both extraction paths on `doc_ids`, append their rows and return the objects with their outcomes.

    Existing rows are kept, unless their document's report matches `is_stale`, in which case they are replaced.
    """
    spark = sink.warehouse.spark
    parts, tables = run_concurrently(
        spark,
        lambda: stage(collection.section_parts()),
        lambda: stage(collection.page_tables()),
    )

    def build_reports() -> DataFrame:
        status = "if(text_status = 'unreadable', why_unreadable, 'ok') as decode_status"
        reason = "if(outcome = 'ok', null, 'text ' || text_status || ', rule ' || rule_status) as reason"
        reports = collection.reports(parts, tables).selectExpr("*", status, reason)
        return stage(reports.select(*collection.objects.columns, *_OUTCOME_COLUMNS))

    reports, _ = run_concurrently(
        spark,
        build_reports,
        lambda: sink.append(collection.objects, parts, tables, doc_ids),
    )
    if is_stale is not None and not reports.filter(is_stale).isEmpty():
        stale_doc_ids = KeySet(reports.filter(is_stale), "doc_id")
        for table in sink.document_tables():
            table.remove(stale_doc_ids.restrict(table.read()))
        sink.append(collection.objects, parts, tables, doc_ids)
    return reports


@dataclass(frozen=True)
class Ingestion:
    """Loads the documents referenced by queue notifications exactly once.

    Rows are written first, then the document's outcome is recorded, and only then are its deliveries
    acknowledged. Each write is idempotent, so a run can be interrupted at any point and retried.
    """

    bucket: Collection | FileBucket
    sink: Sink

    @property
    def warehouse(self) -> Warehouse:
        return self.sink.warehouse

    def load_documents(self, keys: DataFrame) -> DataFrame:
        """Load the documents with these distinct `object_key`s; return the key, doc_id, outcome and counts of each.

        Documents already loaded as 'ok' are skipped. All others are retried, since their pages or rule may
        have arrived. A document's existing rows are kept unless its row counts have changed.
        """
        loaded_table = self.warehouse.loaded_documents
        objects = stage(self.bucket.find(keys))
        previous = loaded_table.read().select(
            "doc_id", struct(*_OUTCOME_COLUMNS).alias("before")
        )
        is_stale = None
        if loaded_table.exists():
            objects = stage(
                objects.join(
                    KeySet(objects, "doc_id").narrow(previous), "doc_id", "left"
                )
            )
            is_stale = expr(
                " or ".join(
                    f"before.{column} not in (0, {column})" for column in ROW_COUNTS
                )
            )
        else:
            objects = objects.join(previous, "doc_id", "left")
        completed = objects.filter("before.outcome = 'ok'").select(
            "object_key", "doc_id", "before.*"
        )
        pending = objects.filter("before.outcome is distinct from 'ok'")
        if not (doc_ids := KeySet(pending, "doc_id")).size:
            return completed
        reports = store_rows(
            self.bucket.open(pending, doc_ids), doc_ids, self.sink, is_stale
        )
        loaded_table.replace(reports)
        return completed.union(reports.select(completed.columns))

    def load(self, messages: DataFrame) -> DataFrame:
        """Load the documents referenced by the deliveries; return the deliveries with their outcomes."""
        parsed = stage(
            notifications.with_object_key(messages).drop("sent_at", "status", "raw_key")
        )
        keys = parsed.groupBy("object_key").agg(
            F.min(struct("received_at", "receipt_handle")).alias("arrival")
        )
        outcome = expr(
            "coalesce(outcome, if(object_key is null, 'bad_message', 'missing'))"
        )
        return stage(
            parsed.join(self.load_documents(keys), "object_key", "left")
            .withColumns({"outcome": outcome, "reason": coalesce("reason", outcome)})
            .fillna(0, ROW_COUNTS)
        )

    def acknowledge(self, deliveries: DataFrame) -> None:
        """Quarantine the deliveries that did not fully succeed, then record every delivery in the ledger once."""
        ledger = self.warehouse.deliveries
        if ledger.exists():
            acknowledged = KeySet(deliveries, "receipt_handle").narrow(ledger.read())
            if not acknowledged.isEmpty():
                deliveries = deliveries.join(
                    acknowledged, "receipt_handle", "left_anti"
                )
        self.warehouse.quarantined_deliveries.replace(
            deliveries.filter("outcome != 'ok'")
        )
        ledger.insert(deliveries)

    def process(self, messages: DataFrame) -> None:
        self.acknowledge(self.load(messages))

    def retry_quarantine(self) -> None:
        """Redeliver the quarantined notifications with new receipt handles, and keep only those that still fail.

        Each new handle is derived from the old one, so rerunning an interrupted retry creates no duplicate deliveries.
        """
        quarantine = self.warehouse.quarantined_deliveries
        failed_deliveries = quarantine.read()
        retry_handle = concat(lit("retry-"), sha2("receipt_handle", 256))
        self.process(
            failed_deliveries.drop("reason").withColumn("receipt_handle", retry_handle)
        )
        quarantine.remove(failed_deliveries)
