"""Split document text into ordered chunks of complete lines.

Pages are concatenated without a separator, so a line, and any marker in it, may span any number of page
breaks. Concatenating whole documents would put the longest statement in a single task. Instead, each block
of pages is concatenated separately, and only the partial lines at block boundaries are merged across blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_set, expr, sort_array

from docgrid.functions.text import has_text
from docgrid.operators.blocks import page_block

# Text from the block's first newline to just before its last. Block 0 has no predecessor, so it keeps its leading text.
_BODY_SQL = r"""
    transform(
        transform(
            filter(pages, p -> p.page <= last_broken and (block = 0 or p.page >= first_broken)),
            p -> struct(
                p.page,
                if(block > 0 and p.page = first_broken, substr(p.text, instr(p.text, '\n')), p.text) as text)),
        p -> struct(
            p.page,
            if(p.page = last_broken,
               left(p.text, length(p.text) - length(substring_index(p.text, '\n', -1)) - 1),
               p.text) as text))
"""

# Text before the body, or the entire block if it has no newline.
_HEAD_SQL = r"""
    transform(
        filter(pages, p -> first_broken is null or (block > 0 and p.page <= first_broken)),
        p -> struct(p.page, substring_index(p.text, '\n', 1) as text))
"""

# Text from the block's last newline to its end.
_TAIL_SQL = r"""
    transform(
        filter(pages, p -> p.page >= last_broken),
        p -> struct(p.page, if(p.page = last_broken, '\n', '') || substring_index(p.text, '\n', -1) as text))
"""


def count_pages(documents: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Return (doc_id, n_pages, last_page, n_blank, n_lost) per document; `n_lost` counts missing page numbers."""
    counts = (
        page_texts.select("doc_id", "page", has_text("text").alias("has_text"))
        .distinct()
        .groupBy("doc_id")
        .agg(
            expr("count(*) as n_pages"),
            expr("max(page) as last_page"),
            expr("count_if(not has_text) as n_blank"),
            expr("greatest(max(page), 0) - count_if(page > 0) as n_lost"),
        )
    )
    return (
        documents.select("doc_id")
        .join(counts, "doc_id", "left")
        .fillna(0, ["n_pages", "n_blank", "n_lost"])
    )


def page_blocks(page_texts: DataFrame) -> DataFrame:
    """Return (doc_id, block, pages) with each block's pages deduplicated and sorted. Null text becomes ''."""
    page = expr("struct(page, coalesce(text, '') as text)")
    return page_texts.groupBy("doc_id", page_block().alias("block")).agg(
        sort_array(collect_set(page)).alias("pages")
    )


def split_blocks(page_texts: DataFrame) -> DataFrame:
    """Split each block into complete lines (body) and the partial lines at its boundaries (head and tail).

    The output columns are (doc_id, block, n_pages, head, body, tail).
    """
    blocks = page_blocks(page_texts).selectExpr(
        "*",
        r"array_min(filter(pages, p -> contains(p.text, '\n')).page) as first_broken",
        r"array_max(filter(pages, p -> contains(p.text, '\n')).page) as last_broken",
    )
    part_exprs = f"{_HEAD_SQL} as head", f"{_BODY_SQL} as body", f"{_TAIL_SQL} as tail"
    return blocks.selectExpr("doc_id", "block", "size(pages) as n_pages", *part_exprs)


def body_chunks(blocks: DataFrame) -> DataFrame:
    """Build the `text_chunks` rows contained within a single block, from the output of `split_blocks`."""
    return blocks.selectExpr(
        "doc_id",
        "2 * block as chunk",
        "body as pages",
        "array_join(body.text, '') as text",
    )


def boundary_chunks(blocks: DataFrame) -> DataFrame:
    """Merge block heads and tails into `text_chunks` rows. Requires all of a document's `split_blocks` rows."""
    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("block", "is_tail")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.selectExpr(
            "doc_id", "block", "posexplode(array(head, tail)) as (is_tail, pages)"
        )
        .filter("size(pages) > 0")
        .withColumn(
            "chunk",
            F.max(expr("if(is_tail = 1, 2 * block + 1, -1)")).over(running_window),
        )
        .groupBy("doc_id", "chunk")
        .agg(expr("sort_array(flatten(collect_list(pages))) as pages"))
        .withColumn("text", array_join("pages.text", ""))
    )


def text_chunks(page_texts: DataFrame) -> DataFrame:
    """Return (doc_id, chunk, pages, text); concatenating `text` in `chunk` order reconstructs the document.

    Chunks are split only immediately before a newline. `pages` holds each page's portion of `text`.
    Only a document's first chunk can have a number below 1.
    """
    blocks = split_blocks(page_texts)
    return body_chunks(blocks).unionByName(boundary_chunks(blocks))


def concat_page_texts(page_texts: DataFrame) -> DataFrame:
    """Return (doc_id, n_pages, n_chars, text), concatenating each document's pages in order with no separator."""
    return (
        page_blocks(page_texts)
        .selectExpr(
            "doc_id",
            "block",
            "size(pages) as n_pages",
            "array_join(pages.text, '') as text",
        )
        .groupBy("doc_id")
        .agg(
            expr("sum(n_pages) as n_pages"),
            expr("sum(length(text)) as n_chars"),
            expr(
                "array_join(sort_array(collect_list(struct(block, text))).text, '') as text"
            ),
        )
    )


def add_page_separators(page_texts: DataFrame) -> DataFrame:
    """Prepend a newline to each page so that its first line does not merge with the previous page's last line."""
    return page_texts.withColumn("text", expr(r"'\n' || coalesce(text, '')"))
