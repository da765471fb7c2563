"""Apply Python functions to rows when the output may be much larger than the input."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docgrid.session import set_default_conf

BATCH_BYTES = 1 << 20
BATCH_ROWS = 1024


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and emit the rows it yields in size-bounded Arrow batches.

    Input batches are kept small too, because a worker retains several times the memory of its largest batch.
    """
    set_default_conf(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in zip(*batch.columns))
        buffer, n_bytes = [], 0
        for result in (
            result
            for row in input_rows
            for result in func(*(value.as_py() for value in row))
        ):
            buffer.append(result)
            n_bytes += sum(len(value) for value in result if isinstance(value, bytes))
            if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_batches, output_schema)
