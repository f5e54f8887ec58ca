from pyspark.sql import functions as F

from ebbtide.llm.columns import document_key, alias_columns
from ebbtide.llm.joins import left_join_lookup
from ebbtide.runtime import session_setting, stage


def test_large_lookup_join_scans_inputs_once_and_splits_skewed_partition(
    spark, large_tables
):
    skewed_id = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    docs = stage(
        spark.range(0, 40_000, 1, 8).select(
            skewed_id.alias("doc_id"), F.hex(skewed_id).alias("text"), "id"
        )
    )
    lookup = stage(
        docs.filter("id < 2").select(
            *alias_columns(document_key()), F.lit(True).alias("marked")
        )
    )
    joined = left_join_lookup(docs, lookup, document_key(), spread_by="doc_id").select(
        "id", "marked"
    )
    with (
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"
        ),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        rows = joined.collect()
    plan = (
        joined._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert sorted(row.id for row in rows if row.marked) == [0, 1, *range(2, 40_000, 2)]
    assert len(rows) == 40_000
    assert plan.count("FileScan") == 2
    assert "skew=true" in plan
