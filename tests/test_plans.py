from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from snowtrawl.plans.ordering import (
    compute_block_levels,
    with_global_row_number,
    with_group_row_number,
    with_prefix_aggregates,
)
from snowtrawl.plans.pruning import MAX_LISTED_KEYS, prune_to_keys
from snowtrawl.plans.scratch import ScratchDir, scratch_root
from snowtrawl.plans.skew import find_hot_keys, skew_join
from snowtrawl.plans.versions import keep_latest
from snowtrawl.queries import collection, edges, privacy, reports
from tests.support import make_df, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(6000, numPartitions=4).selectExpr("id", key_expr)


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, large_scale, skewed, how):
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
    )
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert collect_tuples(
        skew_join(skewed, lookup_df, "key", how, spread_by=["id"])
    ) == collect_tuples(skewed.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(spark, large_scale):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = skew_join(df, session.range(9000).toDF("key"), "key", spread_by=["id"])
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 5


@pytest.mark.parametrize(("partitions", "nr_hot"), [(8, 0), (2000, 1)])
def test_hot_key_threshold_depends_on_shuffle_partition_count(
    spark, partitions, nr_hot
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    assert (
        len(
            find_hot_keys(
                session.range(50_000).selectExpr("if(id % 1000 = 0, 0, id) AS key"),
                ["key"],
            )
        )
        == nr_hot
    )


def test_skew_join_rejects_mismatched_key_types_and_full_outer_join(
    large_scale, skewed
):
    with pytest.raises(TypeError, match="same types"):
        skew_join(skewed, skewed.selectExpr("int(key) AS key"), "key", spread_by=["id"])
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, "key", "full", spread_by=["id"])


@pytest.mark.parametrize("nr_keys", [0, 3, 2000])
def test_prune_to_keys_pushes_down_filter_for_small_key_sets(
    spark, large_scale, tmp_path, capsys, nr_keys
):
    spark.range(5000).write.parquet(str(tmp_path / "rows"))
    pruned_df = prune_to_keys(
        spark.read.parquet(str(tmp_path / "rows")), "id", spark.range(nr_keys)
    )
    assert pruned_df.count() == (nr_keys if nr_keys <= MAX_LISTED_KEYS else 5000)
    assert ("In(id, [0,1,2])" in get_explain_output(pruned_df, capsys)) == (
        nr_keys == 3
    )


def test_global_row_number_is_contiguous_across_range_partitions(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "id % 3 AS tie")
    actual = collect_tuples(
        with_global_row_number(df, [desc("tie"), "id"], "place", scratch), "place", "id"
    )
    assert actual == list(enumerate(sorted(range(500), key=lambda id: (-(id % 3), id))))


def test_group_row_number_matches_window_function_on_skewed_data(
    large_scale, skewed, scratch
):
    df = skewed.dropna()
    numbered_df = with_group_row_number(
        df, ["key"], ["id"], "place", find_hot_keys(df, ["key"]), scratch
    )
    expected = collect_tuples(
        df, "id", "row_number() OVER (PARTITION BY key ORDER BY id) - 1"
    )
    assert collect_tuples(numbered_df, "id", "place") == expected


@pytest.mark.parametrize(
    ("highest", "nr_levels"), [(5, 1), (2**33, 1), (2**40, 2), (2**63 - 1, 4)]
)
def test_block_level_count_grows_with_value_range(spark, highest, nr_levels):
    assert (
        len(
            compute_block_levels(make_df(spark, "id bigint", [(-1,), (highest,)]), "id")
        )
        == nr_levels
    )


@pytest.mark.parametrize("levels", [[], [4], [3, 2, 1]])
def test_prefix_aggregates_match_window_functions_across_blocks(spark, levels):
    df = spark.range(-200, 200, 3).selectExpr(
        "id", "pmod(id, 2) AS key", "nullif(pmod(id * 7, 13), 0) AS v"
    )
    aggregates = {"most": ("max", "v"), "least": ("min", "v"), "total": ("sum", "v")}
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = collect_tuples(
        df, "id", f"max(v) {window}", f"min(v) {window}", f"nvl(sum(v) {window}, 0)"
    )
    assert (
        collect_tuples(
            with_prefix_aggregates(df, ["key"], "id", levels, **aggregates),
            "id",
            *aggregates,
        )
        == expected
    )


def test_keep_latest_uses_partial_aggregation_before_shuffle(skewed, capsys):
    assert "partial_max_by" in get_explain_output(
        keep_latest(skewed, ["key"], ["id"]), capsys
    )


def test_forward_edge_stats_prunes_unused_columns(spark, sample_dir, capsys):
    plan = get_explain_output(edges.forward_edge_stats(spark, sample_dir), capsys)
    assert "fwd_from:struct<channel_id:bigint>>" in plan
    assert "text:string" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.topic_mentions_by_month,
        collection.incremental_messages,
        privacy.pseudonymise_mentions,
    ],
)
def test_query_plans_avoid_cross_joins_python_udfs_and_broadcasts(
    spark, large_scale, sample_dir, capsys, query
):
    plan = get_explain_output(query(spark, sample_dir), capsys)
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "EvalPython", "BroadcastExchange")
        if node in plan
    ]


def test_scratch_dir_is_deleted_on_context_exit(spark):
    with ScratchDir(spark, "test") as scratch:
        materialized_df, row_count = scratch.count(spark.range(5))
        assert row_count == materialized_df.count() == 5
    scratch_path = Path(urlparse(scratch.path).path)
    assert scratch_path.parent.exists()
    assert not scratch_path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    session = make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(make_cluster_session())
