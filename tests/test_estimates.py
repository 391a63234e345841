"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

import pytest

from snowtrawl.plans.frequent import frequent_items
from snowtrawl.queries import reports
from snowtrawl.queries.edges import URL_EDGE_STATS_SQL
from snowtrawl.reports import estimates
from tests.odd_tables import EdgeCaseTables
from tests.support import run_duckdb, collect_tuples, write_landed


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    rows_by_table = EdgeCaseTables(seed=2).build() if request.param == "odd" else {}
    return write_landed(tmp_path_factory.mktemp(request.param), rows_by_table)


def assert_counts_are_close(estimates_df, data_dir, statement):
    exact_counts = {
        row[:-1]: row[-1]
        for row in zip(*run_duckdb(data_dir, statement).to_pydict().values())
    }
    assert {row[:-1]: row[-1] for row in collect_tuples(estimates_df)} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_approx_forwarding_channels_is_within_tolerance(spark, data_dir):
    statement = """
        SELECT fwd_from.channel_id AS target, count(DISTINCT date_trunc('month', message_date)),
               count(DISTINCT channel_id)
        FROM raw_messages WHERE NOT is_service AND target IS NOT NULL GROUP BY 1"""
    assert_counts_are_close(
        reports.approx_forwarding_channels(spark, data_dir), data_dir, statement
    )


def test_approx_monthly_senders_is_within_tolerance(spark, data_dir):
    statement = """
        SELECT coalesce(language_code, 'unknown'), date_trunc('month', message_date)::DATE,
               count(DISTINCT from_id)
        FROM raw_messages LEFT JOIN channels_to_query c ON c.id = channel_id
        WHERE NOT is_service AND from_id IS NOT NULL GROUP BY 1, 2"""
    assert_counts_are_close(
        reports.approx_monthly_senders(spark, data_dir), data_dir, statement
    )


def test_priority_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    statement = """
        SELECT coalesce(language_code, 'unknown'), list(collection_priority ORDER BY collection_priority)
        FROM channels_to_query WHERE collection_priority IS NOT NULL GROUP BY 1"""
    priorities_by_language = dict(
        zip(*run_duckdb(data_dir, statement).to_pydict().values())
    )
    rows = collect_tuples(reports.approx_priority_quantiles(spark, data_dir))
    assert {language: count for language, count, *_ in rows} == {
        language: len(priorities)
        for language, priorities in priorities_by_language.items()
    }
    for language, count, *quantiles in rows:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                rank
                for rank, priority in enumerate(
                    priorities_by_language[language], start=1
                )
                if priority == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_approx_top_linked_usernames_is_within_tolerance(spark, data_dir):
    statement = f"SELECT linked_channel_username, sum(nr_messages)::INT FROM ({URL_EDGE_STATS_SQL}) GROUP BY 1"
    exact_counts = dict(zip(*run_duckdb(data_dir, statement).to_pydict().values()))
    total = sum(exact_counts.values())
    approx_counts = dict(
        collect_tuples(reports.approx_top_linked_usernames(spark, data_dir))
    )
    assert set(approx_counts) >= {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    }
    assert all(exact_counts[name] >= 0.003 * total for name in approx_counts)
    assert approx_counts == pytest.approx(
        {name: exact_counts[name] for name in approx_counts}, abs=0.002 * total
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(400_000, numPartitions=7).selectExpr(
        "if(id % 1000 < 50, id % 10, id + 10) AS item"
    )
    approx_counts = dict(
        collect_tuples(frequent_items(items_df, "item", min_share=0.004))
    )
    assert approx_counts == pytest.approx(
        dict.fromkeys(range(10), 2000), abs=400_000 * 0.004 / 7
    )


def test_priority_quantiles_are_within_tolerance_on_large_input(spark):
    priority_expr = (
        "CAST(id * 7919 % 200000 / 200000 AS decimal(10, 9)) AS collection_priority"
    )
    frontier_df = spark.range(200_000, numPartitions=16).selectExpr(
        "'EN' AS language_code", priority_expr
    )
    ((*_, p10, p50, p90),) = collect_tuples(
        estimates.estimate_priority_quantiles(frontier_df)
    )
    assert [float(p10), float(p50), float(p90)] == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.002
    )


def test_merged_sketches_deduplicate_forwarders_across_months(spark):
    forwards_df = spark.range(300_000).selectExpr(
        "id % 100000 AS channel_id",
        "false AS is_service",
        "struct(1L AS channel_id) AS fwd_from",
        "make_timestamp(2024, int(id div 100000) + 1, 1, 0, 0, 0) AS message_date",
    )
    ((_, nr_months, estimate),) = collect_tuples(
        estimates.estimate_distinct_forwarders(
            estimates.build_forwarder_sketches(forwards_df)
        )
    )
    assert (nr_months, estimate) == (3, pytest.approx(100_000, rel=0.03))
