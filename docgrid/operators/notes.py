"""Identify the notes in each document from its page text, and detect duplicate or overlapping documents."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, expr, regexp_extract

from docgrid.defaults import HEADER_CELLS
from docgrid.functions.digests import sequence_digest
from docgrid.functions.text import WHITE_SPACE_CLASS, tokens
from docgrid.operators.blocks import last_non_null, with_running_aggregates, page_block
from docgrid.operators.chunks import page_blocks
from docgrid.operators.components import connected_components
from docgrid.operators.joins import join_aggregate, join_summaries
from docgrid.storage import stage

# Header labels printed above a note's number, sheet, trade date and account.
FIELD_LABELS = ("Nr.", "Nota", "Folha", "Data", "Pregão", "CONTA")


def note_fields(page_texts: DataFrame) -> DataFrame:
    """Extract the four values below each page's first label line. All are null unless exactly four are found."""
    space_pattern = rf"[{WHITE_SPACE_CLASS}&&[^\n]]"
    labels_pattern = f"{space_pattern}++".join(map(re.escape, FIELD_LABELS))
    next_line = regexp_extract(
        "text", rf"(?md)^{space_pattern}*+{labels_pattern}{space_pattern}*+$\n?(.*)", 1
    )
    is_complete_sql = f"size(found) = {len(HEADER_CELLS)}"
    field_exprs = (
        f"if({is_complete_sql}, found[{i}], null) as {name}"
        for i, name in enumerate(HEADER_CELLS)
    )
    return (
        page_texts.withColumn("found", tokens(next_line))
        .selectExpr("doc_id", "page", *field_exprs)
        .distinct()
    )


def note_page_ranges(fields: DataFrame) -> DataFrame:
    """Return ranges of consecutive pages with the same note number, forward-filling missing numbers."""
    pages = with_running_aggregates(
        stage(fields.select("doc_id", "page", "nr_nota")),
        ["doc_id"],
        ["page"],
        page_block(),
        earlier_note=last_non_null(col("nr_nota"), "page"),
        earlier_page=(F.max, col("page")),
    )
    new_run_sql = "int(earlier_page is not null and nr_nota is not null and not nr_nota <=> earlier_note.value) as breaks"
    pages = stage(
        pages.selectExpr(
            "doc_id",
            "page",
            "coalesce(nr_nota, earlier_note.value) as nr_nota",
            new_run_sql,
        )
    )
    return (
        with_running_aggregates(
            pages,
            ["doc_id"],
            ["page"],
            page_block(),
            earlier_breaks=(F.sum, col("breaks")),
        )
        .groupBy(
            "doc_id",
            expr("int(coalesce(earlier_breaks, 0) + breaks) as run_no"),
            "nr_nota",
        )
        .agg(
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
            count("*").alias("n_pages"),
        )
    )


def cluster_by_shared_notes(fields: DataFrame) -> DataFrame:
    """Return (doc_id, family_id, n_docs, n_notes) for the connected components of documents that share notes.

    Each document is linked only to the lowest `doc_id` containing each of its notes, avoiding all-pairs edges.
    """
    doc_notes = stage(fields.select("doc_id", "nr_nota").distinct())
    first_docs = stage(
        doc_notes.dropna().groupBy("nr_nota").agg(F.min("doc_id").alias("holder"))
    )
    edges = (
        doc_notes.join(first_docs, "nr_nota")
        .selectExpr("doc_id as a", "holder as b")
        .filter("a != b")
        .distinct()
    )
    note_counts = doc_notes.selectExpr("doc_id", "0 as n_notes").union(
        first_docs.selectExpr("holder", "1")
    )
    members = stage(
        note_counts.groupBy("doc_id")
        .agg(F.sum("n_notes").alias("n_notes"))
        .join(
            connected_components(edges).withColumnRenamed("node", "doc_id"),
            "doc_id",
            "left",
        )
        .withColumn("component", coalesce("component", "doc_id"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("doc_id").alias("family_id"),
        count("*").alias("n_docs"),
        F.sum("n_notes").alias("n_notes"),
    )
    return join_aggregate(members.drop("n_notes"), component_stats, ["component"]).drop(
        "component"
    )


def content_digests(page_texts: DataFrame) -> DataFrame:
    """Return (doc_id, digest) for documents with text. The digest hashes the token sequence, ignoring page breaks."""
    block_tokens = tokens(array_join("pages.text", " ")).alias("tokens")
    blocks = stage(page_blocks(page_texts).select("doc_id", "block", block_tokens))
    window_sql = "partition by doc_id order by block rows between unbounded preceding and 1 preceding"
    offsets = blocks.selectExpr(
        "doc_id",
        "block",
        f"coalesce(sum(size(tokens)) over ({window_sql}), 0) as tokens_before",
    )
    return (
        join_summaries(blocks, offsets, ["doc_id", "block"])
        .selectExpr(
            "doc_id", "tokens_before", "posexplode(tokens) as (position, token)"
        )
        .groupBy("doc_id")
        .agg(sequence_digest(expr("tokens_before + position"), "token").alias("digest"))
    )


def find_duplicate_objects(objects: DataFrame, digests: DataFrame) -> DataFrame:
    """Return (doc_id, object_key, original_doc_id, n_copies) for objects that share their digest with another."""
    object_digests = stage(
        objects.select("doc_id", "object_key", "uploaded_at").join(digests, "doc_id")
    )
    duplicate_groups = (
        object_digests.groupBy("digest")
        .agg(
            expr("min(struct(uploaded_at, doc_id)).doc_id as original_doc_id"),
            count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
    )
    return join_aggregate(object_digests, duplicate_groups, ["digest"]).select(
        "doc_id", "object_key", "original_doc_id", "n_copies"
    )
