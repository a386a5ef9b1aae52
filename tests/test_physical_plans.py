"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from orderlens.operators import ordering
from orderlens.operators.sampling import uniform_sample
from orderlens.operators.versions import one_per_key
from orderlens.plans import scorers
from tests.support import temporary_spark_conf


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_prune_columns_and_push_down_filters(spark, awkward_dir, plan_of):
    plan = plan_of(scorers.score_threshold_metrics(spark, awkward_dir), "formatted")
    assert (
        "struct<order_item_id:bigint,benefit_per_order:double,late_delivery_risk:bigint>"
        in plan
    )
    assert re.search(r"PushedFilters: \[IsNotNull\(score\), In\(target_name", plan)


def test_rows_are_partially_deduplicated_before_shuffle(spark, plan_of):
    plan = plan_of(one_per_key(spark.range(100).selectExpr("id % 2 AS k", "id"), "k"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_running_totals_shuffle_once_by_range(spark, plan_of):
    partitioned_df = ordering.assign_range_partitions(
        spark.range(50_000).selectExpr("id AS x", "1L AS w"), [], "x"
    )
    plan = plan_of(ordering.add_running_totals(partitioned_df, [], "x", ["w"]))
    (shuffle,) = re.findall(r"Exchange .*", plan[: plan.index("Scan ExistingRDD")])
    assert "hashpartitioning(_range" in shuffle
    assert (
        max(size for _, size in partitioned_df.groupBy("_range").count().collect())
        < 20_000
    )


def test_add_row_ids_shuffles_twice(spark, plan_of, monkeypatch):
    plans = []
    original_checkpointed = ordering.checkpointed
    monkeypatch.setattr(
        ordering,
        "checkpointed",
        lambda df: plans.append(plan_of(df)) or original_checkpointed(df),
    )
    plans.append(
        plan_of(ordering.add_row_ids(spark.range(100).selectExpr("id % 7 AS k")))
    )
    assert len(re.findall(r"Exchange \w+partitioning", "".join(plans))) == 2


def test_sample_counts_duplicates_by_hash_and_selects_rows_by_broadcast_join(
    spark, plan_of
):
    plan = plan_of(
        uniform_sample(
            spark.range(1000).selectExpr("id", "repeat('x', int(id)) AS wide"),
            10,
            rows=1000,
        )
    )
    assert "BroadcastHashJoin" in plan and not re.search(r"Aggregate.*wide", plan)


def test_label_scores_splits_skewed_join_key_across_tasks(spark, plan_of):
    scores_df = spark.range(30_000).selectExpr(
        "id AS score_id",
        "IF(id % 3 = 0, 0, id) AS order_item_id",
        "'late' AS target_name",
        "sin(id) AS score",
    )
    lines_df = spark.range(30_000).selectExpr(
        "id AS order_item_id", "id % 2 AS late", "id % 2 AS loss"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_spark_conf(spark, skew_join_conf):
        labelled_df = scorers.label_scores(scores_df, lines_df)
        assert labelled_df.toArrow().num_rows == 30_000
        assert "skew=true" in plan_of(labelled_df)
    with temporary_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            scorers.label_scores(scores_df, lines_df)
            .selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task
        )
        assert (
            len(partition_ids) == 30_000 and partition_ids.value_counts().max() < 10_000
        )
