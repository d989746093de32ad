"""Physical plan checks: partial aggregation, early top-N cut, one scan, no Python."""

from __future__ import annotations

from conftest import data_folder
from pyspark.sql import functions as F
from pyspark.sql import Window

from querylens.plans import core


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyword_counts_scan_once_aggregate_partially_and_stay_in_the_jvm(spark):
    plan = executed_plan(core.keyword_counts(spark, data_folder("sf0.01")))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "partial_count" in final
    assert "EvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = executed_plan(core.url_counts(spark, data_folder("sf0.01")))
    assert "ReadSchema: struct<line_id:bigint,file_name:string,line:string>" in plan
    assert "PushedFilters: [IsNotNull(file_name)]" in plan


def test_top_n_over_distinct_counts_cuts_before_the_exchange(spark):
    counts = spark.createDataFrame([(i % 50, f"k{i}") for i in range(2000)], "cnt bigint, keyword string")
    levels = counts.select("cnt").distinct()
    ranked = levels.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("cnt").desc()))).where("r <= 30")
    assert "WindowGroupLimit" in executed_plan(ranked)
