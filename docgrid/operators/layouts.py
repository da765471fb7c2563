"""Classify and cluster documents by print layout.

A layout is identified by its words and their positions. Models operate on pages, so a long statement
is just many ordinary examples. A document's layout is then chosen by a weighted vote of its pages.
"""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count_distinct,
    expr,
    floor,
    inline,
    lit,
    pmod,
    regexp_replace,
    size,
)

from docgrid.functions.text import has_text, trimmed
from docgrid.operators.joins import lookup_table
from docgrid.operators.pages import PAGE_KEYS
from docgrid.storage import stage

# Positions are bucketed to a grid of this many points, coarse enough to absorb printer jitter.
GRID = 8
N_FEATURES = 1 << 14

# Number of hash buckets used to find frequent texts. Also bounds the broadcast of the frequent buckets.
N_COUNTERS = 1 << 15

# A page's marks are highly correlated. Treating them as this many independent features keeps confidence informative.
_INDEPENDENT_MARKS = 4

MAX_CLUSTERS = 12
# Pages are first split into more clusters than there are layouts; those meeting the similarity threshold are merged.
_FINE_GROUPS = 32
_SAME_LAYOUT_THRESHOLD = 0.6


def page_features(fragments: DataFrame) -> DataFrame:
    """Return (doc_id, page, n_marks, features) for every page.

    A mark is a hash of a fragment's text, with numbers masked, and its left edge, right edge or vertical position.
    """
    masked_text = regexp_replace(trimmed("text"), "-?[0-9][0-9.,]*+", "9")
    marks_sql = ", ".join(
        f"hash(shape, '{edge}', floor({edge} / {GRID}))" for edge in ("x0", "x1", "y0")
    )
    pages = (
        fragments.withColumn("shape", masked_text)
        .selectExpr(
            *PAGE_KEYS,
            f"explode_outer(if(shape != '', array({marks_sql}), null)) as mark",
        )
        .groupBy(*PAGE_KEYS)
        .agg(collect_set("mark").alias("marks"))
    )
    hashing_tf = HashingTF(
        inputCol="marks", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(pages).select(
        *PAGE_KEYS, size("marks").alias("n_marks"), "features"
    )


def fit_layouts(labelled_pages: DataFrame) -> PipelineModel:
    """Train a `layout` classifier on `page_features`. Naive Bayes only counts, so training is one deterministic pass."""
    indexer = StringIndexer(
        inputCol="layout", outputCol="label", stringOrderType="alphabetAsc"
    )
    return Pipeline(stages=[indexer, NaiveBayes(smoothing=0.01)]).fit(labelled_pages)


def predict_layouts(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """Predict each document's layout by soft voting over its pages, weighted by their mark counts.

    Returns (doc_id, layout, confidence, fit). `confidence` is the predicted layout's share of the vote,
    and `fit` is the mean log-likelihood per mark under that layout.
    """
    indexer, classifier = model.stages
    layout_scores = arrays_zip(
        lit(list(indexer.labelsArray[0])).alias("layout"), "odds", "likelihood"
    )
    odds_sql = f"transform(likelihood, l -> exp((l - array_max(likelihood)) * least({_INDEPENDENT_MARKS} / weight, 1)))"
    # Sum as decimals so that the result does not depend on row order.
    return (
        classifier.transform(pages)
        .select(
            "doc_id",
            expr("n_marks + 1 as weight"),
            vector_to_array(col("rawPrediction")).alias("likelihood"),
        )
        .withColumn("odds", expr(odds_sql))
        .select(
            "doc_id",
            "weight",
            expr("aggregate(odds, 0d, (a, b) -> a + b) as all_odds"),
            inline(layout_scores),
        )
        .groupBy("doc_id", "layout")
        .agg(
            expr(
                "double(sum(cast(weight * odds / all_odds as decimal(18,6)))) / sum(weight) as confidence"
            ),
            expr("double(sum(cast(likelihood as decimal(18,6)))) / sum(weight) as fit"),
        )
        .groupBy("doc_id")
        .agg(expr("max(struct(confidence, layout, fit)) as winner"))
        .select("doc_id", "winner.layout", "winner.confidence", "winner.fit")
    )


def _merge_similar(
    centroids: np.ndarray, sizes: np.ndarray, max_clusters: int
) -> np.ndarray:
    """Merge fine-grained clusters agglomeratively and return the final label of each.

    The most similar pair is merged while its cosine similarity meets the threshold or more than `max_clusters` remain.
    """
    labels = np.arange(len(centroids))
    while len(unique_labels := np.unique(labels)) > 1:
        weighted_sums = np.array(
            [
                sizes[labels == label] @ centroids[labels == label]
                for label in unique_labels
            ]
        )
        unit_vectors = weighted_sums / np.linalg.norm(
            weighted_sums, axis=1, keepdims=True
        )
        similarity = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unique_labels))
        if (
            similarity.max() < _SAME_LAYOUT_THRESHOLD
            and len(unique_labels) <= max_clusters
        ):
            break
        i, j = sorted(np.unravel_index(similarity.argmax(), similarity.shape))
        labels[labels == unique_labels[j]] = unique_labels[i]
    return labels


def discover_layouts(pages: DataFrame, max_clusters: int = MAX_CLUSTERS) -> DataFrame:
    """Cluster documents by layout, using materialised `page_features`.

    Returns (doc_id, cluster_id, cluster_size, is_example).
    Unlike plain k-means, bisecting k-means initialises the same way regardless of partitioning.
    Its clusters are used as training labels for the classifier; each cluster's best-fitting document is its example.
    """
    non_blank_pages = pages.filter("n_marks > 0")
    if non_blank_pages.isEmpty():
        assignments = pages.selectExpr(
            "doc_id", "'blank' as layout", "0d as fit"
        ).distinct()
    else:
        kmeans = BisectingKMeans(
            k=_FINE_GROUPS,
            maxIter=4,
            seed=1,
            distanceMeasure="cosine",
            predictionCol="group",
        )
        model = kmeans.fit(non_blank_pages)
        sizes = np.maximum(model.summary.clusterSizes[: len(model.clusterCenters())], 1)
        labels = _merge_similar(np.array(model.clusterCenters()), sizes, max_clusters)
        labelled = model.transform(non_blank_pages).withColumn(
            "layout", lit(labels.astype(str).tolist())[col("group")]
        )
        assignments = stage(predict_layouts(fit_layouts(labelled), pages))
    cluster_stats = assignments.groupBy("layout").agg(
        expr("min(doc_id) as cluster_id"),
        expr("count(*) as cluster_size"),
        expr("min(struct(-fit, doc_id)).doc_id as example"),
    )
    return assignments.join(lookup_table(cluster_stats), "layout").selectExpr(
        "doc_id", "cluster_id", "cluster_size", "doc_id = example as is_example"
    )


def _build_hashed_counters(items: DataFrame) -> DataFrame:
    """Return (counter, n) in a single scan: the item count per hash bucket, and the page count under a null counter."""
    counts = items.groupingSets([["counter"], PAGE_KEYS], "counter", *PAGE_KEYS).count()
    return counts.groupBy("counter").agg(
        expr("sum(if(counter is null, 1, count)) as n")
    )


def recurring_texts(
    fragments: DataFrame,
    min_support: float,
    band_height: float,
    n_buckets: int = N_COUNTERS,
) -> DataFrame:
    """Return (text, band, n_pages) for texts found in the same y band on at least a `min_support` fraction of pages.

    A first pass counts texts in hash buckets, which can only overestimate (Fang et al., 1998). Only texts in frequent
    buckets are then shuffled and counted exactly, so most amounts and note numbers are dropped before the shuffle.
    """
    band = floor(col("y0") / band_height).try_cast("int")
    items = fragments.select(
        *PAGE_KEYS, trimmed("text").alias("text"), band.alias("band")
    )
    items = items.withColumn("counter", pmod(F.hash("text", "band"), lit(n_buckets)))
    bucket_counts = stage(_build_hashed_counters(items))
    n_pages = bucket_counts.filter("counter is null").select("n").scalar()
    frequent_buckets = broadcast(
        bucket_counts.filter(col("n") / n_pages >= min_support)
    )
    return (
        items.join(frequent_buckets, "counter", "left_semi")
        .filter("text != ''")
        .groupBy("text", "band")
        .agg(count_distinct(*PAGE_KEYS).alias("n_pages"))
        .filter(col("n_pages") / n_pages >= min_support)
    )
