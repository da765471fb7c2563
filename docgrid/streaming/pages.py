"""Incrementally update the extracted text as decoded pages arrive out of order.

Pages and each block's parsed section parts are stored in tables, because a long statement would
be too large for per-document streaming state. A late page only requires reparsing its own block
and the lines that span block boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, struct
from pyspark.sql.streaming import StreamingQuery

from docgrid.operators import chunks, sections
from docgrid.operators.blocks import page_block
from docgrid.operators.joins import KeySet
from docgrid.session import run_concurrently
from docgrid.sinks.table import Table
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.feeds import Feed
from docgrid.sources.tables import SCHEMAS, Inputs
from docgrid.storage import stage
from docgrid.streaming.runner import POLL_SECONDS, for_each_batch, await_queries

_BLOCK_KEYS = ["doc_id", "block"]


def _parse_blocks(page_texts_df: DataFrame) -> DataFrame:
    """Return (doc_id, block, n_pages, head, tail, parts): each block's boundary text and its body's section parts."""
    blocks_df = stage(chunks.split_blocks(page_texts_df))
    parts_df = sections.chunk_parts(chunks.body_chunks(blocks_df))
    parts_agg = collect_list(struct(*parts_df.columns)).alias("parts")
    block_parts_df = parts_df.groupBy("doc_id", expr("chunk div 2 as block")).agg(
        parts_agg
    )
    return blocks_df.drop("body").join(block_parts_df, _BLOCK_KEYS, "left")


def text_statuses(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "text_statuses",
        "doc_id bigint, n_pages bigint, status string, n_rows bigint",
        ("doc_id",),
    )


def start_page_assembly(
    page_feed: Feed, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a query that replaces the `pdf_text` and `text_statuses` rows of the documents in each batch."""
    pages_table = warehouse.table(
        "received_pages", SCHEMAS["page_texts"], ("doc_id", "page")
    )

    def reassemble_documents(batch_df: DataFrame, _: int) -> None:
        affected_docs = KeySet(batch_df, "doc_id")
        pages_table.append(
            batch_df.dropDuplicates(["doc_id", "page"]), affected_docs.narrow
        )
        pages_df = affected_docs.narrow(pages_table.read()).withColumn(
            "block", page_block()
        )
        affected_pages_df = pages_df.join(
            batch_df.select("doc_id", page_block().alias("block")).distinct(),
            _BLOCK_KEYS,
            "left_semi",
        )
        parsed_df = _parse_blocks(affected_pages_df)
        blocks_table = warehouse.table(
            "parsed_blocks", parsed_df.schema, tuple(_BLOCK_KEYS)
        )
        blocks_table.replace(parsed_df)

        blocks_df = affected_docs.restrict(blocks_table.read(), col("block"))
        boundary_parts_df = sections.chunk_parts(chunks.boundary_chunks(blocks_df))
        parts_df = stage(
            blocks_df.select(inline("parts")).unionByName(boundary_parts_df)
        )
        page_counts_df = blocks_df.groupBy("doc_id").agg(
            F.sum("n_pages").alias("n_pages")
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.pdf_text.replace(
                sections.text_cells(parts_df), keys=affected_docs.keys
            ),
            lambda: text_statuses(warehouse).replace(
                sections.row_widths(parts_df).join(page_counts_df, "doc_id")
            ),
        )

    return for_each_batch(
        page_feed.read(),
        reassemble_documents,
        warehouse.progress_folder("page_assembly"),
        poll_seconds,
    )


def stream_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the decoded pages in arbitrary order and return each document's final text status."""
    warehouse = Warehouse(spark)
    await_queries(
        start_page_assembly(
            Feed.replay(Inputs(spark, data_dir), "page_texts"), warehouse, None
        )
    )
    return text_statuses(warehouse).read()
