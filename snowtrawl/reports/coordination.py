"""Detect channels that post the same web pages within a time window, excluding forwards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs
from snowtrawl.operators.messages import latest_messages_where
from snowtrawl.plans.scratch import materialise
from snowtrawl.plans.skew import TILE_ROWS, skew_join, tiled_join

WINDOW = timedelta(hours=168)


def get_first_shares(raw_df: DataFrame) -> DataFrame:
    """Return the earliest ``shared_at`` per page and channel, excluding forwards and service messages."""
    messages = raw_df.selectExpr(
        "channel_id",
        "id",
        "fetched_at",
        "message_date",
        "if(is_service OR fwd_from IS NOT NULL, NULL, media.webpage.id) AS page_id",
    )
    direct_shares = latest_messages_where(messages, "page_id IS NOT NULL")
    return direct_shares.groupBy("page_id", "channel_id").agg(
        F.min("message_date").alias("shared_at")
    )


def detect_coordinated_sharing(
    raw_df: DataFrame, window: timedelta = WINDOW, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row per channel pair whose first shares of the same page are at most ``window`` apart.

    ``channel_a`` has the lower id. ``nr_pages`` counts the matching pages, ``nr_a_first`` and ``nr_b_first`` count
    those each channel shared strictly earlier, and ``nr_pages_a`` and ``nr_pages_b`` are each channel's page totals.

    Shares are bucketed into window-sized time slots and joined only within the same or the next slot, so the cost
    scales with the number of matching pairs. A tiled join handles the skew when a page goes viral within a slot.
    """
    window_micros = window // timedelta(microseconds=1)
    if window_micros < 0:
        raise ValueError("the window must not be negative")
    shares = materialise(get_first_shares(raw_df), "page-shares")
    page_counts = shares.groupBy("channel_id").agg(expr("count(*) AS nr_pages"))
    bucketed_shares = skew_join(
        shares, page_counts, "channel_id", spread_by=["page_id"]
    ).selectExpr(
        "page_id",
        f"unix_micros(shared_at) DIV {window_micros + 1} AS slot",
        "struct(unix_micros(shared_at) AS at, channel_id AS id, nr_pages) AS share",
    )
    earlier_shares = bucketed_shares.withColumnRenamed("share", "early")
    later_shares = bucketed_shares.selectExpr(
        "page_id", "explode(array(slot, slot - 1)) AS slot", "share AS late"
    )
    pairs = (
        tiled_join(earlier_shares, later_shares, ["page_id", "slot"], tile_rows)
        .filter(f"early < late AND late.at - early.at <= {window_micros}")
        .selectExpr(
            "if(early.id < late.id, early, late) AS a",
            "if(early.id < late.id, late, early) AS b",
        )
    )
    return pairs.groupBy(*exprs("a.id AS channel_a", "b.id AS channel_b")).agg(
        *exprs(
            "count(*) AS nr_pages",
            "count_if(a.at < b.at) AS nr_a_first",
            "count_if(b.at < a.at) AS nr_b_first",
            "max(a.nr_pages) AS nr_pages_a",
            "max(b.nr_pages) AS nr_pages_b",
        )
    )
