"""Modularity sweeps over a graph partitioned into array-backed blocks, so edges are not shuffled between sweeps.

Vertices are hash-partitioned into blocks together with all their edges. Spark shuffles only *messages*,
which are arrays that one block sends to another:

* ``labels``: the labels of the sender's vertices that have a neighbour in the receiving block;
* ``shares``: the sender's partial volumes for the labels that the receiver aggregates, and the blocks that need them;
* ``volumes``: the aggregated label volumes.

Edges are stored in both directions, so both blocks know which vertices a ``labels`` message refers to.
Every vertex also has a zero-weight self-loop, which makes its current label one of its candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snowtrawl.functions.hashing import xxhash64
from snowtrawl.plans.shipping import ship_library

_MESSAGE_DDL = "block int, sender int, kind string, arrays binary, fit decimal(38, 0), would_move boolean"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "kind": pa.string(),
        "arrays": pa.binary(),
        "fit": pa.decimal128(38, 0),
        "would_move": pa.bool_(),
    }
)


class BlockGraph:
    """Context manager for a graph cached as blocks. Lost blocks are recomputed from the materialised tables.

    Args:
        edges: Materialised ``source``, ``target`` and ``weight`` rows in both directions, with bigint ids.
        vertices: Materialised ``id`` and ``volume`` rows for all vertices, including isolated ones.
    """

    def __init__(self, edges: DataFrame, vertices: DataFrame, nr_blocks: int):
        ship_library(edges.sparkSession)
        self._nr_blocks = nr_blocks
        self_loops = vertices.selectExpr(
            "id", "id AS neighbour", "0L AS weight", "volume"
        )
        all_edges = self_loops.union(
            edges.selectExpr("target", "source", "weight", "0L")
        )
        partitioned = self._dealt(
            all_edges.selectExpr(
                "*",
                self._block_of("id", "block"),
                self._block_of("neighbour", "sender"),
            )
        )
        self._blocks = self._dealt(
            partitioned.groupBy("block").applyInArrow(
                _serialize_block, "block int, arrays binary"
            )
        )
        # Populate the cache eagerly: Spark only knows its partitioning once it is materialised.
        self._blocks.persist().count()

    def announce(self, labels: DataFrame) -> DataFrame:
        """Build the initial messages that publish the ``label`` of every ``id``."""
        block_labels = labels.selectExpr("id", "label", self._block_of("id", "block"))
        return self._at_blocks(
            block_labels, partial(_send_labels, self._nr_blocks), _MESSAGE_DDL
        )

    def sweep(
        self, messages: DataFrame, total: int, seed: int, moving_percent: int
    ) -> DataFrame:
        """Run one sweep on materialised messages. One output message per block has its pre-sweep ``fit`` and ``would_move``."""
        partial_volumes = self._dealt(messages.filter("kind = 'shares'"))
        incoming = messages.filter("kind = 'labels'").union(
            partial_volumes.groupBy("block").applyInArrow(
                _aggregate_volumes, _MESSAGE_DDL
            )
        )
        return self._at_blocks(
            incoming,
            partial(_sweep, self._nr_blocks, total, str(seed), moving_percent),
            _MESSAGE_DDL,
        )

    def labels(self, messages: DataFrame) -> DataFrame:
        """Decode messages into (id, label, volume) rows."""
        self_messages = messages.filter("kind = 'labels' AND sender = block")
        return self._at_blocks(
            self_messages, _build_label_table, "id bigint, label bigint, volume bigint"
        )

    def __enter__(self) -> BlockGraph:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._blocks.unpersist()

    def _block_of(self, vertex_col: str, alias: str) -> str:
        return f"int(pmod(xxhash64({vertex_col}), {self._nr_blocks})) AS {alias}"

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._nr_blocks, "block")

    def _at_blocks(
        self, df: DataFrame, kernel: Callable[[_Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def apply_kernel(packed, arrived):
            return kernel(
                _Block(
                    packed["block"][0].as_py(),
                    *_deserialize_arrays(packed["arrays"][0]),
                ),
                arrived,
            )

        return (
            self._blocks.groupBy("block")
            .cogroup(self._dealt(df).groupBy("block"))
            .applyInArrow(apply_kernel, schema)
        )


class _Block(NamedTuple):
    """One partition of the vertices, sorted by id, with their edges.

    Attributes:
        ends, neighbours, weights: For each edge, the index of its local vertex, the index of its neighbour
            in the incoming labels (ordered by sender), and its weight.
        shown, shown_to: Routing table that pairs a vertex index with each block in which it has a neighbour.
    """

    number: int
    ids: np.ndarray
    volumes: np.ndarray
    ends: np.ndarray
    neighbours: np.ndarray
    weights: np.ndarray
    shown: np.ndarray
    shown_to: np.ndarray


def _serialize_block(edges):
    def get_sorted_column(name: str) -> np.ndarray:
        return edges[name].to_numpy().astype(np.int64)[order]

    order = np.argsort(edges["id"].to_numpy())
    ids, vertex_idx = np.unique(get_sorted_column("id"), return_inverse=True)
    volumes = np.add.reduceat(get_sorted_column("volume"), _run_starts(vertex_idx))
    senders = get_sorted_column("sender")
    neighbour_ids, neighbour_ranks = np.unique(
        get_sorted_column("neighbour"), return_inverse=True
    )
    _, neighbour_idx = np.unique(
        senders * len(neighbour_ids) + neighbour_ranks, return_inverse=True
    )
    route_blocks, route_vertex_idx = _distinct_pairs(senders, vertex_idx, len(ids))
    payload = _serialize_arrays(
        ids,
        volumes,
        vertex_idx,
        neighbour_idx,
        get_sorted_column("weight"),
        route_vertex_idx,
        route_blocks,
    )
    return pa.table({"block": edges["block"][:1], "arrays": [payload]})


def _send_labels(nr_blocks: int, block: _Block, labels: pa.Table) -> pa.Table:
    return _messages_to_table(
        _build_outgoing_messages(
            nr_blocks, block, labels.sort_by("id")["label"].to_numpy()
        )
    )


def _build_label_table(block: _Block, own: pa.Table) -> pa.Table:
    (labels,) = _read_messages(own, "labels")
    return pa.table({"id": block.ids, "label": labels, "volume": block.volumes})


def _build_outgoing_messages(
    nr_blocks: int, block: _Block, labels: np.ndarray
) -> Iterator[dict]:
    yield from _build_messages(
        "labels", block.number, block.shown_to, labels[block.shown]
    )
    unique_labels, label_codes = np.unique(labels, return_inverse=True)
    subscribers, needed_codes = _distinct_pairs(
        block.shown_to, label_codes[block.shown], len(unique_labels)
    )
    partial_volumes = np.where(
        subscribers == block.number,
        np.bincount(label_codes, block.volumes).astype(np.int64)[needed_codes],
        0,
    )
    owner_blocks = xxhash64(unique_labels) % nr_blocks
    yield from _build_messages(
        "shares",
        block.number,
        owner_blocks[needed_codes],
        unique_labels[needed_codes],
        partial_volumes,
        subscribers,
    )


def _aggregate_volumes(arrived):
    labels, partial_volumes, subscribers = _read_messages(arrived, "shares")
    unique_labels, label_codes = np.unique(labels, return_inverse=True)
    volumes = np.bincount(label_codes, partial_volumes).astype(np.int64)
    subscribers, needed_codes = _distinct_pairs(
        subscribers, label_codes, len(unique_labels)
    )
    return _messages_to_table(
        _build_messages(
            "volumes",
            arrived["block"][0].as_py(),
            subscribers,
            unique_labels[needed_codes],
            volumes[needed_codes],
        )
    )


def _sweep(
    nr_blocks: int,
    total: int,
    seed: str,
    moving_percent: int,
    block: _Block,
    arrived: pa.Table,
) -> pa.Table:
    known_labels, label_volumes = _read_messages(arrived, "volumes")
    (labels,) = _read_messages(arrived, "labels")
    neighbour_codes = pc.index_in(labels, value_set=pa.array(known_labels)).to_numpy()[
        block.neighbours
    ]
    current_codes = neighbour_codes[block.weights == 0]

    pair_keys = block.ends * len(known_labels) + neighbour_codes
    order = np.argsort(pair_keys, kind="stable")
    group_starts = _run_starts(pair_keys[order])
    vertex_idx = block.ends[group_starts]
    label_codes = neighbour_codes[order[group_starts]]
    weights = np.add.reduceat(block.weights[order], group_starts)
    volumes = block.volumes[vertex_idx]
    is_current = label_codes == current_codes[vertex_idx]
    fits = weights.astype(float) * total - volumes.astype(float) * (
        label_volumes[label_codes] - is_current * volumes
    )

    current_fits = fits[is_current]
    best_fits = np.maximum.reduceat(fits, _run_starts(vertex_idx))
    would_move = best_fits > current_fits
    should_move = would_move & (xxhash64(block.ids, seed) % 100 < moving_percent)
    is_best = should_move[vertex_idx] & (fits == best_fits[vertex_idx])
    moving_idx = vertex_idx[is_best]
    best_labels = known_labels[label_codes[is_best]]
    tiebreakers = xxhash64(block.ids[moving_idx], best_labels, seed)
    max_tiebreakers = np.full(len(current_codes), np.iinfo(np.int64).min)
    np.maximum.at(max_tiebreakers, moving_idx, tiebreakers)
    is_selected = tiebreakers == max_tiebreakers[moving_idx]
    new_labels = known_labels[current_codes]
    new_labels[moving_idx[is_selected]] = best_labels[is_selected]

    # Sum the high and low bits separately so the result is exact and independent of the partitioning.
    high, low = (
        int(part.astype(np.int64).sum()) for part in np.divmod(current_fits, 2**32)
    )
    first, *rest = _build_outgoing_messages(nr_blocks, block, new_labels)
    return _messages_to_table(
        [
            first | {"fit": (high << 32) + low, "would_move": bool(would_move.any())},
            *rest,
        ]
    )


def _build_messages(
    kind: str, sender: int, receivers: np.ndarray, *columns: np.ndarray
) -> Iterator[dict]:
    """Yield one message per receiver with its rows of ``columns``, preserving row order."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max())), kind="stable"
    )
    for row_idx in np.split(order, _run_starts(receivers[order])[1:]):
        payload = _serialize_arrays(*(column[row_idx] for column in columns))
        yield {
            "block": int(receivers[row_idx[0]]),
            "sender": sender,
            "kind": kind,
            "arrays": payload,
        }


def _read_messages(messages: pa.Table, kind: str) -> list[np.ndarray]:
    """Concatenate the columns of all messages of the given kind, ordered by sender."""
    matching = messages.filter(pc.equal(messages["kind"], kind)).sort_by("sender")
    return [
        np.concatenate(parts)
        for parts in zip(*map(_deserialize_arrays, matching["arrays"]))
    ]


def _messages_to_table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), _MESSAGE_ARROW_SCHEMA)


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    return np.concatenate(
        [[len(arrays), *map(len, arrays)], *arrays], dtype="<i8"
    ).tobytes()


def _deserialize_arrays(packed: pa.Scalar) -> list[np.ndarray]:
    values = np.frombuffer(packed.as_buffer(), "<i8")
    lengths, data = np.split(values[1:], values[:1])
    return np.split(data, np.cumsum(lengths[:-1]))


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray, right_cardinality: int
) -> tuple[np.ndarray, np.ndarray]:
    pair_keys = np.sort(left * right_cardinality + right)
    return np.divmod(pair_keys[_run_starts(pair_keys)], right_cardinality)
