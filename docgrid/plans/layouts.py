"""Jobs for rule-free table detection, layout classification and drafting extraction rules."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, mode

from docgrid.operators import geometry, lattice, layouts
from docgrid.operators.pages import document_pages, page_pieces
from docgrid.sinks.table import FULL, next_revision
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from docgrid.storage import stage

log = logging.getLogger(__name__)


def _read_training_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return document_pages(
        inputs["text_fragments"], inputs["layout_labels"].filter("fold = 'train'")
    )


def ruled_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tables drawn with ruling lines on each page."""
    return lattice.table_bounds(
        lattice.find_ruled_tables(Inputs(spark, data_dir)["ruling_lines"])
    )


def lattice_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cells from ruled tables, using the ruling lines as row and column boundaries."""
    inputs = Inputs(spark, data_dir)
    return lattice.ruled_cells(inputs["ruling_lines"], inputs["text_fragments"])


def detect_table_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unruled tables on each page and return their areas and separators in extraction rule format."""
    return geometry.find_unruled_tables(
        page_pieces(Inputs(spark, data_dir)["text_fragments"])
    ).drop("pieces")


def detected_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cells from the unruled tables on each page. Useful for documents with no matching rule yet."""
    return geometry.unruled_cells(
        page_pieces(Inputs(spark, data_dir)["text_fragments"])
    )


def frequent_anchors(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.02,
    band_height: float = 20,
) -> DataFrame:
    """Find candidate anchors for new rules: text that appears at the same vertical position on many pages."""
    anchors = layouts.recurring_texts(
        Inputs(spark, data_dir)["text_fragments"], min_share, band_height
    )
    return anchors.withColumnRenamed("n_pages", "approx_pages")


def learn_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each layout's column separators from the trade lines of its training documents."""
    return geometry.find_column_separators(
        geometry.trade_text_coverage(_read_training_pages(spark, data_dir))
    )


def draft_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft extraction rule for each labelled layout, to avoid measuring coordinates by hand."""
    return geometry.infer_extraction_rules(
        stage(geometry.region_examples(_read_training_pages(spark, data_dir)))
    )


def predict_layout(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit a classifier on the training fold and predict each document's layout for rule selection.

    The model is saved under `layout_model` and reloaded for inference. Predictions are written to
    `layout_predictions`, and their accuracy on the test fold to `layout_accuracy`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    labels = inputs["layout_labels"]
    features = stage(layouts.page_features(inputs["text_fragments"]))
    train_labels = labels.filter("fold = 'train'")
    train_df = features.join(train_labels, "doc_id")
    if train_df.isEmpty():
        most_common_layout = train_labels.agg(
            mode("layout", deterministic=True)
        ).scalar()
        predictions = (
            features.select("doc_id")
            .distinct()
            .withColumns({"layout": most_common_layout, "confidence": lit(0.0)})
        )
    else:
        model_path = next_revision(spark, f"{warehouse.root}/layout_model", FULL)
        layouts.fit_layouts(train_df).save(model_path)
        predictions = layouts.predict_layouts(
            PipelineModel.load(model_path), features
        ).drop("fit")
    predictions = warehouse.publish("layout_predictions", predictions)
    accuracy = predictions.join(
        labels.filter("fold = 'test'").selectExpr("doc_id", "layout as label"), "doc_id"
    ).agg(expr("count(*) as n_docs"), expr("avg(int(layout = label)) as accuracy"))
    log.info(
        "layouts on the test fold: %s",
        warehouse.publish("layout_accuracy", accuracy).first(),
    )
    return predictions


def cluster_layouts(
    spark: SparkSession, data_dir: str, *, max_clusters: int = layouts.MAX_CLUSTERS
) -> DataFrame:
    """Cluster the collection by layout, with one example per cluster, to show which rules are needed."""
    features = stage(layouts.page_features(Inputs(spark, data_dir)["text_fragments"]))
    return layouts.discover_layouts(features, max_clusters)
