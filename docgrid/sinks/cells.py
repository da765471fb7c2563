"""Sink for extracted tables in long format: one row per cell, regardless of each document's column names."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from docgrid.operators import regions, sections
from docgrid.operators.joins import KeySet
from docgrid.session import run_concurrently
from docgrid.sinks.table import Table
from docgrid.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class CellTables:
    warehouse: Warehouse
    run_date: date

    def append(
        self, documents: DataFrame, parts: DataFrame, tables: DataFrame, doc_ids: KeySet
    ) -> None:
        """Append the cells of the documents' staged section parts and page tables, skipping those already stored."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.pdf_text.append(
                sections.text_cells(parts), doc_ids.narrow
            ),
            lambda: self.warehouse.targets.append(
                regions.target_cells(tables, self.run_date), doc_ids.narrow
            ),
        )

    def document_tables(self) -> list[Table]:
        """Return all tables that contain rows extracted from documents."""
        return [self.warehouse.pdf_text, self.warehouse.targets]
