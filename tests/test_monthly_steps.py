"""Test that the cost of a monthly collection step scales with the months it processes."""

from __future__ import annotations
from snowtrawl.operators.incremental import build_monthly_queries
from tests.support import (
    NOW,
    at,
    channel,
    count_jobs,
    make_df,
    get_max_shuffle_read,
    message,
    peer,
    collect_tuples,
    values,
)

RESUME_POINTS_SCHEMA = "channel_id bigint, resume_at timestamp, cursor_id bigint"
DUE_SCHEMA = "channel_id bigint, bin_nr int, id bigint"


def test_empty_months_are_not_shuffled(spark, large_scale, scratch):
    resume_points_df = make_df(spark, RESUME_POINTS_SCHEMA, [(1, at("2000-01-01"), 0)])
    due_df = make_df(spark, DUE_SCHEMA, [(1, 7, 5)])
    with count_jobs(spark) as jobs:
        queries_df = scratch.keep(
            build_monthly_queries(resume_points_df, due_df, NOW, "me")
        )
    assert queries_df.count() == 300 and get_max_shuffle_read(spark, jobs) <= 2


def test_month_range_queries_resume_from_cursor_of_earlier_months(spark):
    resume_points_df = make_df(
        spark,
        RESUME_POINTS_SCHEMA,
        [(1, at("2024-01-31"), 2), (2, at("2024-10-15"), 4), (3, at("2024-12-01"), 0)],
    )
    due_df = make_df(
        spark, DUE_SCHEMA, [(1, 0, 6), (1, 2, 5), (1, 3, 8), (1, 3, 9), (1, 4, 10)]
    )
    queries_df = build_monthly_queries(resume_points_df, due_df, NOW, "me", range(2, 4))
    actual = collect_tuples(
        queries_df,
        "channel_id",
        "bin_nr",
        "nr_messages",
        "message_offset_id",
        "saved_cursor",
    )
    assert actual == [(1, 2, 1, 6, 6), (1, 3, 2, 6, 9), (2, 2, 0, 4, 4)]
    assert collect_tuples(queries_df) == collect_tuples(
        build_monthly_queries(resume_points_df, due_df, NOW, "me").filter(
            "bin_nr IN (2, 3)"
        )
    )
