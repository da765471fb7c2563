"""Group positioned text fragments by page.

All layout processing is done per page. Pages are small regardless of document length, so a single
shuffle distributes any collection without skew, and the remaining page logic uses array expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr, sort_array

from docgrid.functions.evaluation import evaluate_once
from docgrid.functions.text import has_text
from docgrid.operators.joins import KeySet, fits_broadcast

PAGE_KEYS = ["doc_id", "page"]

# Maximum distance, in points, between positions that count as the same line.
TOLERANCE = 2


def page_pieces(fragments: DataFrame, *carry: str) -> DataFrame:
    """Return (doc_id, page, *carry, pieces) for every page with text.

    `pieces` holds the page's non-blank fragments, deduplicated and sorted top to bottom.
    """
    fragment = expr("struct(y0, x0, seq, x1, (x0 + x1) / 2 as x_mid, text)")
    return (
        fragments.filter(has_text("text"))
        .select(*PAGE_KEYS, *carry, evaluate_once(fragment).alias("piece"))
        .groupBy(*PAGE_KEYS, *carry)
        .agg(sort_array(collect_set("piece"), asc=False).alias("pieces"))
    )


def document_pages(fragments: DataFrame, documents: DataFrame) -> DataFrame:
    """Return `page_pieces` for the given documents, joined with the document columns.

    Fragments of other documents are filtered out before the shuffle. If `documents` is too large to
    broadcast, it is first joined to the page keys only. The final join reuses the pages' existing
    partitioning, so page content is neither reshuffled nor partitioned by document.
    """
    if fits_broadcast(documents):
        return page_pieces(
            fragments.join(broadcast(documents), "doc_id"),
            *documents.drop("doc_id").columns,
        )
    fragments = KeySet(documents, "doc_id").narrow(fragments)
    page_metadata = fragments.select(*PAGE_KEYS).distinct().join(documents, "doc_id")
    return page_pieces(fragments).join(page_metadata.hint("shuffle_hash"), PAGE_KEYS)


def with_lines(pages: DataFrame) -> DataFrame:
    """Add `lines` by splitting `pieces` wherever the baseline drops by more than `TOLERANCE`.

    Only consecutive fragments are compared, so small offsets can accumulate within one line.
    """
    starts_sql = f"array_compact(transform(pieces, (p, i) -> if(i = 0 or pieces[i - 1].y0 - p.y0 > {TOLERANCE}, i, null)))"
    lines_sql = "transform(starts, (at, i) -> slice(pieces, at + 1, coalesce(get(starts, i + 1), size(pieces)) - at))"
    return (
        pages.withColumn("starts", expr(starts_sql))
        .withColumn("lines", expr(lines_sql))
        .drop("starts")
    )
