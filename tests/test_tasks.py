"""Tests for Python worker processing of large rows, using synthetic data."""

from docgrid.operators.tasks import flat_map


def test_flat_map_limits_input_and_output_batch_size_for_large_partition(
    spark, monkeypatch
):
    files_df = (
        spark.newSession()
        .range(3000, numPartitions=1)
        .selectExpr("id", "binary(repeat('x', 4000 + id % 2))")
    )
    original_map_in_arrow = type(files_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_in_arrow_with_size_checks(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_with_size_checks)
    result_df = flat_map(
        files_df, lambda *values: [values], "id bigint, content binary"
    )
    assert tuple(
        result_df.selectExpr("count(distinct id)", "sum(length(content))").first()
    ) == (3000, 12_001_500)
