from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from snowtrawl.reports.content import summarize_shared_sites
from snowtrawl.reports.coordination import detect_coordinated_sharing
from snowtrawl.reports.history import compute_member_turnover
from snowtrawl.reports.threads import summarize_reply_threads
from snowtrawl.tables import FETCHES, MEMBERS, MESSAGES
from tests.support import at, fetch, make_df, message, collect_tuples


def test_shared_sites_extracts_host_from_nonstandard_urls(spark):
    urls = [
        *(f"https://WWW.news.example/{path}" for path in ("a b", "a|b", "100%")),
        *(
            f"http://{host}/"
            for host in (
                "my_site.example",
                "münchen.example:8080",
                "me@ειδήσεις.example",
            )
        ),
        "no url",
    ]
    messages = [
        message(1, id, media={"webpage": {"id": id, "url": url}})
        for id, url in enumerate(urls)
    ]
    actual = collect_tuples(
        summarize_shared_sites(make_df(spark, MESSAGES, messages)),
        "site",
        "nr_messages",
    )
    assert actual == [
        ("my_site.example", 1),
        ("münchen.example", 1),
        ("news.example", 3),
        ("ειδήσεις.example", 1),
    ]


def test_deep_reply_chain_resolves_to_root_message(spark):
    reply_chain = [
        message(1, id, from_id=id % 3, reply_to={"msg_id": id - 1})
        for id in range(1, 71)
    ]
    forward_reference = message(1, 80, reply_to={"msg_id": 81})
    messages_df = make_df(
        spark,
        MESSAGES,
        [*reply_chain, forward_reference, message(1, 81, reply_to={"msg_id": 80})],
    )
    assert collect_tuples(
        summarize_reply_threads(messages_df),
        "root_id",
        "nr_replies",
        "depth",
        "nr_senders",
    ) == [(1, 69, 69, 3), (80, 1, 1, 0)]


def test_member_turnover_skips_hidden_lists_and_counts_empty_lists(spark):
    users_by_day = {
        "2024-01-01": [1, 2],
        "2024-02-01": [9],
        "2024-03-01": [2, 3, 3, 4],
        "2024-04-01": [],
    }
    fetches = [
        fetch(1, day, full_chat={"can_view_participants": day != "2024-02-01"})
        for day in users_by_day
    ]
    members = [
        {"channel_id": 1, "fetched_at": at(day), "user_id": user_id}
        for day in users_by_day
        for user_id in users_by_day[day]
    ]
    turnover_df = compute_member_turnover(
        make_df(spark, FETCHES, fetches), make_df(spark, MEMBERS, members)
    )
    actual = collect_tuples(
        turnover_df, "month(fetched_at)", "nr_members", "nr_joined", "nr_left"
    )
    assert actual == [(1, 2, None, None), (3, 3, 2, 1), (4, 0, 0, 3)]


def test_coordinated_sharing_matches_brute_force_on_skewed_pages(spark, large_scale):
    rng, start = random.Random(0), at("1969-12-31")
    share_hours = {
        (page, channel_id): rng.randrange(48)
        for page, share_count in enumerate((120, 9, 9))
        for channel_id in range(share_count)
    }
    messages = [
        message(
            channel_id,
            page,
            message_date=start + timedelta(hours=hour),
            media={"webpage": {"id": page}},
        )
        for (page, channel_id), hour in share_hours.items()
    ]
    lags_by_pair = defaultdict(list)
    share_counts = Counter(channel_id for _, channel_id in share_hours)
    for (page, a), (other_page, b) in combinations(sorted(share_hours), 2):
        if (
            page == other_page
            and abs(lag := share_hours[page, b] - share_hours[page, a]) <= 5
        ):
            lags_by_pair[a, b].append(lag)
    expected = [
        (
            a,
            b,
            len(lags),
            sum(lag > 0 for lag in lags),
            sum(lag < 0 for lag in lags),
            share_counts[a],
            share_counts[b],
        )
        for (a, b), lags in sorted(lags_by_pair.items())
    ]
    assert (
        collect_tuples(
            detect_coordinated_sharing(
                make_df(spark, MESSAGES, messages * 2), timedelta(hours=5), tile_rows=4
            )
        )
        == expected
    )
