"""Generate small random tables with nulls, ties, duplicates, boundary values and hot keys.

All names, phone numbers and texts are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import NOW, at

IDS = [2**33 + i for i in range(36)]
NAMES = [
    "Alpha_one",
    "alpha_ONE",
    "joinchat",
    "old_name",
    *(f"chan_{i}" for i in range(24)),
]
WORDS = [
    "Clima",
    "clima 24",
    "CLIMA-24",
    "ΕΚΛΟΓΉ",
    "été",
    "ete",
    "100%",
    "a_b",
    "a.b",
    "d'or",
    "さろ",
    "x",
    "😀",
]
SNIPPETS = [
    *WORDS,
    *(
        "@someone",
        "@Someone_2,",
        "mail@example",
        "@abc",
        "@" + "a" * 33,
        "@@twice@again",
        "é@accent",
    ),
    *(
        "xmsg.example/chan_1",
        "msg.example/abc",
        "msgxexample/chan_2",
        "émsg.example/chan_3é",
    ),
    *(
        "msg.example/" + "a" * 33,
        '"quoted", \\',
        "line\r\nbreak\n",
        "\ttab\r",
        "null",
        "\\N",
        " ",
    ),
]
BOUNDARY_TIMESTAMPS = [
    NOW,
    NOW - timedelta(microseconds=1),
    NOW - timedelta(days=1),
    NOW - timedelta(days=1, microseconds=1),
    NOW + timedelta(days=3),
    *map(
        at,
        (
            "2024-01-31 10:00",
            "2024-02-29 10:00",
            "2024-03-31 09:59:59.999999",
            "2024-12-01",
        ),
    ),
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[1, 2]",
    '"text"',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}]',
    "{'id': 1}",
]
TOPICS = [
    "chans_to_query",
    "comment_labels",
    "comment_images",
    "collected_metadata",
    "collected_comments",
    "sync",
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        fetches = self.keyed(self.fetch, 150, "channel_id", "fetched_at")
        return {
            "search_keywords": self.repeated([self.keyword() for _ in range(25)]),
            "peer_directory": [self.peer(id) for id in self.random.sample(IDS, 32)],
            "channels_to_query": [self.channel(id) for id in IDS[:20]],
            "channels_to_requery": [{"id": id} for id in self.random.sample(IDS, 16)],
            "message_forward_links": self.repeated([self.edge() for _ in range(60)]),
            "message_url_links": self.repeated([self.edge() for _ in range(60)]),
            "channel_fetches": fetches,
            "chat_members": self.keyed(
                lambda: self.member(fetches), 300, "channel_id", "fetched_at", "user_id"
            ),
            "raw_messages": self.keyed(
                self.message, 900, "channel_id", "id", "fetched_at"
            ),
            "topic_records": self.keyed(
                self.record, 500, "topic", "partition_nr", "record_offset"
            ),
            "videos": [self.video(i) for i in range(90)],
            "video_comments": self.keyed(self.comment, 300, "comment_id", "fetched_at"),
        }

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, value):
        return None if self.random.random() < 0.15 else value

    def sparse(self, **fields) -> dict:
        return {name: self.maybe(value) for name, value in fields.items()}

    def several(self, make_item, max_length: int) -> list | None:
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.random.randint(0, max_length))]
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        self.random.shuffle(rows)
        return rows

    def keyed(self, make_row, count: int, *key_columns: str) -> list[dict]:
        """Generate rows, ensuring that rows with the same key are exact duplicates."""
        rows = (make_row() for _ in range(count))
        return self.repeated(
            list(
                {tuple(row[name] for name in key_columns): row for row in rows}.values()
            )
        )

    def id(self) -> int:
        return IDS[0] if self.random.random() < 0.3 else self.pick(*IDS)

    def access_hash(self) -> int:
        return self.pick(-(2**63), 2**63 - 1, 2**53 + 1, 7)

    def figure(self) -> int:
        return self.pick(-2, 0, 0, 1, 2, 5, 4000)

    def time(self) -> datetime:
        random_ts = at("2024-01-01") + timedelta(
            microseconds=self.random.randrange(370 * 86400 * 10**6)
        )
        return self.pick(random_ts, random_ts, self.pick(*BOUNDARY_TIMESTAMPS))

    def text(self) -> str:
        link = self.pick("https://msg.example/", "MSG.example/s/") + self.pick(*NAMES)
        return " ".join(
            self.pick(link, self.pick(*SNIPPETS), "word")
            for _ in range(self.random.randint(0, 5))
        )

    def keyword(self) -> dict:
        return self.sparse(
            keyword_id=self.pick("k1", "k2", "K3"),
            keyword=self.pick(*WORDS, "", "  ", " clima ", "word word", "+"),
            lang=self.pick("English", "FRENCH", "greek", "Polish", "Polish ", "Dutch"),
            topic=self.pick("health", "Health", "energy"),
        )

    def peer(self, id: int) -> dict:
        return {
            "id": id,
            "access_hash": self.access_hash(),
            "status": self.pick("ok", "ok", "ok", "ok", "ok", "private", "invalid"),
            "peer_type": self.pick("channel", "channel", "channel", "channel", "user"),
            **self.sparse(
                username=self.pick(*NAMES), title=" ".join(self.random.sample(WORDS, 2))
            ),
        }

    def channel(self, id: int) -> dict:
        numeric_columns = (
            "nr_participants",
            "nr_messages",
            "distance_from_core",
            "last_queried_message_id",
        )
        counter_columns = (
            "nr_forwarding_channels",
            "nr_recommending_channels",
            "nr_linking_channels",
        )
        return {"id": id, "access_hash": self.access_hash()} | self.sparse(
            username=self.pick(*NAMES),
            created_at=self.time(),
            channel_last_queried_at=self.maybe(self.time()),
            messages_last_queried_at=self.maybe(self.time()),
            search_keyword=self.pick(*WORDS[:5]),
            search_topic=self.pick("health", "Health"),
            language_code=self.pick("EN", "en", "JA", "unknown"),
            collection_priority=Decimal(
                self.pick("0", "0.000000001", "0.123456789", "9.999999999")
            ),
            **{name: self.figure() for name in (*numeric_columns, *counter_columns)},
        )

    def edge(self) -> dict:
        return {
            "linking_channel_id": self.id(),
            "linked_channel_id": self.id(),
        } | self.sparse(
            linked_channel_username=self.pick(*NAMES, " chan_1", ""),
            nr_messages=self.figure(),
            first_message_date=self.time(),
            last_message_date=self.time(),
        )

    def fetch(self) -> dict:
        id = self.id()
        status = self.pick("ok", "ok", "ok", "ok", "ok", "private", "invalid", "error")
        header = {
            "channel_id": id,
            "fetched_at": self.time(),
            "data_owner": self.pick("a", "b"),
            "status": status,
        }

        def make_chat() -> dict:
            return self.sparse(
                id=self.pick(id, id, self.id()),
                access_hash=self.access_hash(),
                username=self.pick(*NAMES[:2]),
                title=self.text(),
                created_at=self.time(),
                participants_count=self.figure(),
                megagroup=self.pick(True, False),
            )

        content = self.sparse(
            full_chat=self.sparse(
                id=id,
                about=self.text(),
                can_view_participants=self.pick(True, True, False),
            ),
            chats=self.several(make_chat, 6),
            recommended=self.several(
                lambda: self.sparse(id=self.id(), access_hash=self.access_hash()), 8
            ),
            message_count=self.figure(),
            language_label=self.pick("EN", "FR"),
        )
        return (
            header | content if status == "ok" or self.random.random() < 0.2 else header
        )

    def member(self, fetches: list[dict]) -> dict:
        fetch = self.pick(*fetches)
        key = {
            "channel_id": fetch["channel_id"],
            "fetched_at": fetch["fetched_at"],
            "user_id": self.pick(*IDS[:7]),
        }
        return key | self.sparse(
            username=self.pick(*NAMES),
            first_name=self.pick("", " Ana", "ana", "Ελένη"),
            last_name=self.pick("Example", str(IDS[0])),
            phone="+000111",
            is_bot=self.pick(True, False, False, False),
        )

    def message(self) -> dict:
        webpage = self.sparse(
            id=self.pick(*IDS[:9]),
            url=self.pick("", "https://A.example/x", "?"),
            title=self.text(),
        )
        actions = (
            "{}",
            '{"kind": "pin", "é": null, "B": [1]}',
            '{"kind": 5, "a": 1, "a": 2, "A": {}}',
        )
        actions += (
            json.dumps(
                {
                    "users": [self.id(), [5], "x"],
                    "by": [{"inviter_id": "7", "user_id": 1.5}],
                }
            ),
        )
        return {
            "channel_id": self.id(),
            "id": self.pick(
                self.random.randint(-1, 30), self.random.randint(16380, 16390), 2**40
            ),
            "fetched_at": self.time(),
            "message_date": self.time(),
            "is_service": self.random.random() < 0.2,
        } | self.sparse(
            from_id=self.id(),
            post_author=self.pick("", "Ana ", "Ελένη"),
            text=self.text(),
            fwd_from=self.sparse(
                channel_id=self.id(),
                channel_post=self.figure(),
                user_id=5,
                from_name="ana",
                sent_at=self.time(),
            ),
            reply_to=self.sparse(msg_id=self.random.randint(0, 30)),
            media=self.sparse(
                kind=self.pick("photo", "Photo", "gif", "poll"),
                size_bytes=2**40,
                webpage=webpage,
            ),
            reactions=self.several(
                lambda: self.sparse(emoticon="👍", total=self.pick(1, 2**31 - 1)), 3
            ),
            view_count=self.pick(0, 10, 2**31 - 1),
            action_json=self.pick(*actions, self.pick(*MALFORMED_JSON)),
        )

    def record(self) -> dict:
        topic = self.pick(*TOPICS)
        fields = {
            name: value
            for name, value in self.payload(topic).items()
            if self.random.random() < 0.9
        }
        base_ts = self.pick(at("2024-03-05"), at("2024-07-31 22:00"), at("2024-11-10"))
        return {
            "topic": topic,
            "partition_nr": self.pick(0, 0, 1),
            "record_offset": self.random.randint(16340, 16420),
            "record_ts": base_ts
            + timedelta(
                minutes=5 * self.random.randint(0, 60), microseconds=self.pick(0, 0, 1)
            ),
            "record_key": self.maybe("key"),
            "payload": (
                self.pick(*MALFORMED_JSON)
                if self.random.random() < 0.1
                else json.dumps(fields)
            ),
        }

    def payload(self, topic: str) -> dict:
        if topic == "chans_to_query":
            return self.sparse(
                id=self.pick(self.id(), self.id(), self.id(), "7", 7.5, 2**63, 99),
                access_hash=self.pick(self.access_hash(), self.access_hash(), "x"),
                username=self.pick(*NAMES, 5),
                distance_from_core=self.pick(0, 1, 3, 4, -1, 2**31, 2.0),
                nr_linking_channels=self.pick(1, 1, 1, 1, True),
                ID=1,
            )
        return self.sparse(
            table=self.pick(
                "video-comments",
                "Video-Comments",
                "video-metadata",
                "Video-Transcripts",
                "a\n",
                "..",
                7,
            ),
            uuid=self.pick(
                f"u{self.random.randint(0, 25)}",
                f"u{self.random.randint(0, 25)}",
                "U1",
                1,
            ),
            video_id=self.pick("v1", "v2", "v3", "nowhere", 3),
            user_id=self.pick("a", "b", 9),
            text=self.pick(self.text(), self.text(), 12, {"a": 1}),
            likes=self.pick(0, 3, 2**31, "4", 2.5),
            date=self.pick(
                "2024-05-01T10:00:00Z",
                "2024-05-01T10:00:00.000001+02:00",
                "soon",
                "2024-13-45",
                5,
            ),
            label=self.pick("hate speech", "Hate Speech", "neutral", 1),
            image_path=self.pick("a/b.png", 4),
            image_bytes=self.pick(2**40, "4"),
            relevance=self.pick(1, 0.5, 2**60),
            author=self.pick(
                {},
                {"handle": "h", "verified": True},
                {"handle": 5, "verified": None, "Handle": "H"},
            ),
            statistics=self.pick(
                {"views": 5, "a": {"b": {"c": {"d": {"e": 1.0}}}}},
                {"views": "5"},
                [1],
                2,
            ),
            transcript=self.pick("😀é", "", 5),
            tags=self.pick([], ["a"], [{"b": 1}], [1, "a"], [[None]]),
        )

    def video(self, index: int) -> dict:
        return {"video_id": f"v{index}", "published_at": self.time()} | self.sparse(
            region_code=self.pick(*["IT"] * 8, "it", "FR"),
            view_count=self.pick(5, 9, 2**40),
            thumbnail=self.pick(b"", b"\x00", b"\x89PNG\xff", b"\x89PNG\xfe"),
        )

    def comment(self) -> dict:
        return {
            "comment_id": f"c{self.random.randint(0, 200)}",
            "fetched_at": self.pick(*BOUNDARY_TIMESTAMPS),
            "video_id": self.pick(
                "v1", f"v{self.random.randint(0, 99)}", f"v{self.random.randint(0, 99)}"
            ),
            "comment_date": self.time(),
        } | self.sparse(
            user_id=self.pick("", " a", "#b"),
            text=self.text(),
            likes=self.figure(),
            replies=self.figure(),
            hate_label=self.pick(True, False),
        )
