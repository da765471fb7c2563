"""Exact pairwise comparison within buckets of any size, and clustering of matches into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)

from docgrid.operators.components import connected_components
from docgrid.operators.joins import fits_broadcast, join_aggregate
from docgrid.storage import stage

TILE_SIZE = 1024


def _join_bucket_grids(entries_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Join entries to their bucket's grid size. Rows are exploded next, so avoid putting a bucket in one partition."""
    if fits_broadcast(grids_df):
        return entries_df.join(broadcast(grids_df), "bucket")
    n_partitions = int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries_df.join(grids_df, "bucket").repartition(n_partitions, "node")


def assign_tiles(entries_df: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Replicate entries (bucket, node, is_probe) across tiles, adding `tile`, `on_left` and `on_right`.

    Within a bucket, each pair of a probe (left side) and an entry (right side) appears in exactly one tile.
    Each side of a tile is limited to roughly `tile_size` entries, regardless of bucket skew.
    Buckets with no pairs to compare are dropped.
    """
    counts_df = entries_df.groupBy("bucket").agg(
        count_if("is_probe").alias("n_probes"), count("*").alias("n_entries")
    )
    grids_df = counts_df.filter("n_probes > 0 AND n_entries > 1").select(
        "bucket",
        ceil(col("n_probes") / tile_size).alias("height"),
        ceil(col("n_entries") / tile_size).alias("width"),
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    grid_row = pmod(xxhash64("node"), height)
    grid_col = pmod(xxhash64("node"), width)
    col_tiles = sequence(grid_col, height * width - 1, width)
    row_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    return (
        _join_bucket_grids(entries_df, stage(grids_df))
        .withColumn(
            "tile",
            explode(
                when(col("is_probe"), array_union(col_tiles, row_tiles)).otherwise(
                    col_tiles
                )
            ),
        )
        .withColumn("on_left", col("is_probe") & (floor(tile / width) == grid_row))
        .withColumn("on_right", tile % width == grid_col)
        .drop("height", "width")
    )


def with_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the connected `component` of each `node`, given edges (a, b). An isolated node is its own component."""
    components_df = stage(connected_components(edges_df))
    return df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def with_smallest_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add the minimum `doc_id` of each row's `component` as `output_col`."""
    df = stage(df)
    return join_aggregate(
        df,
        df.groupBy("component").agg(F.min("doc_id").alias(output_col)),
        ["component"],
    )
