"""Exact word counts of a corpus."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docgrid.llm.batches import Words, text_slices

COUNT_BATCH_BYTES = 8 << 20


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], Words]) -> DataFrame:
    """Return (word, n) for every word in the `text` column. Map-side aggregation avoids skew from frequent words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], COUNT_BATCH_BYTES):
                yield pa.record_batch(
                    tokenize(texts).values.value_counts().flatten(), names=["word", "n"]
                )

    return (
        docs.select("text")
        .mapInArrow(count_partition, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
