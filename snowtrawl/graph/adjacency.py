"""Edge lists prepared for repeated traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowtrawl.plans.sizes import is_small
from snowtrawl.plans.skew import KeySalting, find_hot_keys
from snowtrawl.session import get_shuffle_partitions


def simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    return edges_df.filter("source <> target").select("source", "target").distinct()


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return the undirected simple graph, with each edge appearing once in each direction."""
    reversed_edge = "struct(target AS source, source AS target)"
    return simplify_edges(
        edges_df.selectExpr(f"inline(array(struct(source, target), {reversed_edge}))")
    )


class Adjacency:
    """Context manager for repeated traversal of materialised edges.

    A large graph is salted, partitioned and sorted once and then cached, so each subsequent join
    shuffles only the vertices. Lost cache partitions are recomputed from the materialised edges.
    """

    def __init__(self, edges_df: DataFrame):
        num_partitions = get_shuffle_partitions(edges_df.sparkSession)
        self._salting = KeySalting(
            ["source"], find_hot_keys(edges_df, ["source"]), num_partitions
        )
        self._edges = self._salting.deal(edges_df, spread_by=["target"])
        self.is_cached = not is_small(edges_df)
        if self.is_cached:
            join_key = self._salting.join_key
            self._edges = (
                self._edges.repartition(num_partitions, *join_key)
                .sortWithinPartitions(*join_key)
                .persist()
            )
            # Spark only knows the partitioning of a cache once it has been materialised.
            self._edges.count()

    def follow(self, vertices_df: DataFrame) -> DataFrame:
        """Propagate each row of ``vertices_df`` along every outgoing edge of its ``id``.

        In the result, ``source`` is the originating vertex and ``id`` is the target vertex.
        """
        joined_df = self._salting.join(
            self._edges, vertices_df.withColumnRenamed("id", "source"), "inner"
        )
        return joined_df.withColumnRenamed("target", "id")

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._edges.unpersist()
