"""Reply thread statistics for collected chats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowtrawl.functions.columns import exprs, union_all
from snowtrawl.operators.messages import ordinary_messages
from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join

_ANCESTOR_KEY = ["channel_id", "ancestor"]


def summarize_reply_threads(raw_messages: DataFrame) -> DataFrame:
    """Return one row per thread root, aggregating its replies at all depths.

    A message's parent is the ordinary message that it replies to, if that exists and has a lower id.
    """
    with ScratchDir(raw_messages.sparkSession, "threads") as scratch:
        latest = ordinary_messages(
            raw_messages, "from_id", "reply_to.msg_id AS ancestor"
        )
        messages = scratch.keep(
            latest.select(*_ANCESTOR_KEY, "id", "message_date", "from_id")
        )
        parents = messages.selectExpr(
            "channel_id", "id AS ancestor", "message_date", "from_id", "0 AS depth"
        )
        replies = skew_join(
            messages.filter("ancestor < id"),
            parents,
            _ANCESTOR_KEY,
            "left_semi",
            spread_by=["id"],
        )
        resolved_replies = _resolve_roots(
            replies.selectExpr("*", "1 AS depth"), scratch
        )
        roots = parents.join(
            resolved_replies.select(*_ANCESTOR_KEY).distinct(),
            _ANCESTOR_KEY,
            "left_semi",
        )
        threads = union_all(roots, resolved_replies).groupBy(
            *exprs("channel_id", "ancestor AS root_id")
        )
        agg_exprs = exprs(
            "max(message_date) FILTER (WHERE depth = 0) AS started_at",
            "max(message_date) FILTER (WHERE depth > 0) AS last_reply_at",
            "count_if(depth > 0) AS nr_replies",
            "max(depth) AS depth",
            "count(DISTINCT from_id) AS nr_senders",
        )
        return materialise(threads.agg(*agg_exprs), "reply-threads")


def _resolve_roots(replies: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Set each reply's ``ancestor`` to its thread root and ``depth`` to its distance from that root.

    Uses pointer jumping: each iteration points a reply at its ancestor's ancestor, doubling the
    distance covered. A reply leaves the working set once its root is resolved.
    """
    unresolved = scratch.keep(replies.selectExpr("*", "false AS has_arrived"))
    resolved_batches = []
    while True:
        ancestor_lookup = union_all(unresolved, *resolved_batches).selectExpr(
            "channel_id",
            "id AS ancestor",
            "struct(ancestor, depth, has_arrived) AS onward",
        )
        updated = skew_join(
            unresolved, ancestor_lookup, _ANCESTOR_KEY, "left", spread_by=["id"]
        ).selectExpr(
            "* EXCEPT (ancestor, depth, has_arrived, onward)",
            "coalesce(onward.ancestor, ancestor) AS ancestor",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.has_arrived, true) AS has_arrived",
        )
        updated, metrics = scratch.measure(
            updated, "count_if(NOT has_arrived) AS nr_moving"
        )
        resolved_batches.append(updated.filter("has_arrived"))
        unresolved = updated.filter("NOT has_arrived")
        if not metrics["nr_moving"]:
            return union_all(*resolved_batches)
