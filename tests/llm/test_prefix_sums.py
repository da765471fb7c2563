from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from docgrid.llm.prefix_sums import with_prefix_sums
from tests.support import assert_same, settings


def test_prefix_sums_across_range_partitions_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 4 = 0, id % 7, null) as g", "xxhash64(id) as k", "id % 5 as v"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf):
        actual = with_prefix_sums(df, ["g"], ["k"], before=col("v"), rank=lit(1))
    window = Window.partitionBy("g").orderBy("k")
    assert len(actual.inputFiles()) > 2
    assert_same(
        actual,
        df.select(
            "*", F.sum("v").over(window) - col("v"), row_number().over(window) - 1
        ),
    )
