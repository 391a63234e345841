"""Test the graph algorithms against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest

from snowtrawl.graph.adjacency import Adjacency
from snowtrawl.graph.communities import _LocalMoveOptimizer, communities
from snowtrawl.graph.components import channel_components
from snowtrawl.graph.overlap import (
    find_candidate_pairs,
    rank_members,
    find_similar_audiences,
)
from snowtrawl.graph.pagerank import pagerank
from snowtrawl.graph.traversal import breadth_first_search
from snowtrawl.plans.scratch import loop_scratch
from snowtrawl.queries.graph import channel_communities
from snowtrawl.tables import FRONTIER
from tests.support import channel, count_jobs, run_duckdb, make_df, collect_tuples

EDGES_SCHEMA = "source bigint, target bigint"
MEMBERSHIPS_SCHEMA = "channel_id bigint, user_id bigint"


def to_undirected(edges):
    return {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}


def reference_component_labels(edges):
    labels = {vertex: vertex for edge in edges for vertex in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def modularity(edges, get_community):
    nr_internal_edges = sum(get_community(a) == get_community(b) for a, b in edges)
    volumes = Counter(get_community(vertex) for edge in edges for vertex in edge)
    return nr_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def validate_communities(communities_df, edges):
    """Check community ids, sizes, connectivity and modularity, and return the vertex-to-community mapping."""
    rows = collect_tuples(communities_df)
    labels = {id: community for id, community, _ in rows}
    assert set(labels) == {vertex for edge in edges for vertex in edge}
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    assert labels == reference_component_labels(
        internal_edges + [(id, id) for id in labels]
    )
    sizes = Counter(labels.values())
    assert [size for *_, size in rows] == [
        sizes[community] for community in labels.values()
    ]
    assert (
        modularity(edges, labels.get)
        >= modularity(edges, reference_component_labels(edges).get) - 1e-12
    )
    return labels


def test_large_graph_traversal_shuffles_only_vertices(
    spark, large_scale, scratch, capsys
):
    edges_df = scratch.keep(
        spark.range(900).selectExpr(
            "if(id % 3 = 0, 0, id) AS source", "id + 1 AS target"
        )
    )
    with Adjacency(edges_df) as graph:
        neighbors_df = graph.follow(spark.range(2))
        neighbors_df.explain()
        assert neighbors_df.count() == 301
    plan_above_cache_scan = capsys.readouterr().out.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_cache_scan
    assert "Exchange" not in plan_above_cache_scan


def test_bfs_terminates_on_cycles_and_breaks_ties_by_lowest_seed_id(spark):
    edges_df = make_df(
        spark, EDGES_SCHEMA, [(1, 2), (2, 3), (3, 1), (3, 3), (7, 3), (7, 2), (8, 9)]
    )
    visited_df = breadth_first_search(
        make_df(spark, "id bigint", [(1,), (7,)]), edges_df
    )
    assert collect_tuples(visited_df) == [(1, 0, 1), (2, 1, 1), (3, 1, 7), (7, 0, 7)]


def test_connected_components_of_long_chain_star_and_isolated_channels(spark):
    edges = (
        [(id, id + 1) for id in range(100, 400)]
        + [(id, 1000) for id in range(500, 600)]
        + [(7, 7)]
    )
    frontier_df = make_df(
        spark, FRONTIER, [channel(1), channel(250, distance_from_core=0)]
    )
    components_df = channel_components(frontier_df, make_df(spark, EDGES_SCHEMA, edges))
    component_counts = collect_tuples(
        components_df.groupBy("component_id", "component_size", "has_core").count()
    )
    assert component_counts == [
        (1, 1, False, 1),
        (7, 1, False, 1),
        (100, 301, True, 301),
        (500, 101, False, 101),
    ]


@pytest.mark.parametrize("iterations", [0, 7])
def test_pagerank_matches_power_iteration(spark, iterations):
    rng = random.Random(1)
    raw_edges = [(rng.randrange(20), rng.randrange(30)) for _ in range(60)]
    edges = {(a, b) for a, b in raw_edges if a != b}
    vertices = {vertex for edge in edges for vertex in edge}
    out_degree = Counter(a for a, _ in edges)
    ranks = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        base_rank = (
            0.15 + 0.85 * sum(ranks[v] for v in vertices if not out_degree[v])
        ) / len(vertices)
        ranks = {
            v: base_rank
            + 0.85 * sum(ranks[a] / out_degree[a] for a, b in edges if b == v)
            for v in vertices
        }
    ranks_df = pagerank(make_df(spark, EDGES_SCHEMA, raw_edges), iterations)
    assert dict(collect_tuples(ranks_df, "id", "rank")) == pytest.approx(
        ranks, rel=1e-12
    )


def make_planted_partition_graph(nr_vertices, nr_edges, nr_groups, intra_group_prob):
    """Generate a random graph in which each vertex's group is its id modulo the number of groups."""
    rng, edges = random.Random(nr_vertices), set()
    while len(edges) < nr_edges:
        source = rng.randrange(nr_vertices)
        step = nr_groups if rng.random() < intra_group_prob else 1
        edges |= to_undirected(
            [(source, rng.randrange(source % step, nr_vertices, step))]
        )
    return list(edges)


PLANTED_GRAPH_PARAMS = [(600, 3000, 8, 0.7), (500, 3000, 10, 0.5), (300, 900, 5, 0.8)]
CLIQUES = [
    edge
    for start_id in (0, 10, 20)
    for edge in combinations(range(start_id, start_id + 6), 2)
]
CLIQUES += [(0, 10), (11, 20), (50, 51)]
STAR = [(0, leaf) for leaf in range(1, 300)]


@pytest.fixture(scope="module")
def grouped(spark, sample_dir):
    """Run community detection on several graphs concurrently, since each takes many small Spark jobs."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    graphs = {
        "cliques": make_df(spark.newSession(), EDGES_SCHEMA, [*CLIQUES, (9, 9)]),
        "reordered": make_df(
            spark.newSession(),
            EDGES_SCHEMA,
            [(b, a) for a, b in reversed(CLIQUES)] + CLIQUES[:5],
        ),
        "star": make_df(no_broadcast_session, EDGES_SCHEMA, STAR),
        **{
            params: make_df(
                spark.newSession(), EDGES_SCHEMA, make_planted_partition_graph(*params)
            )
            for params in PLANTED_GRAPH_PARAMS
        },
    }
    with ThreadPoolExecutor(len(graphs) + 1) as pool:
        sample_future = pool.submit(channel_communities, spark.newSession(), sample_dir)
        return dict(zip(graphs, pool.map(communities, graphs.values()))) | {
            "sample": sample_future.result()
        }


def test_small_graph_sweep_runs_in_one_job(spark):
    with loop_scratch(spark, "test") as scratch:
        edges_df = scratch.keep(
            make_df(spark, EDGES_SCHEMA, CLIQUES).selectExpr(
                "*", "1L AS weight", "5L AS target_volume"
            )
        )
        labels_df = scratch.keep(
            spark.range(52).selectExpr("id", "id AS label", "5L AS volume")
        )
        with count_jobs(spark) as jobs:
            scratch.keep(
                _LocalMoveOptimizer(260, scratch)._sweep(Adjacency(edges_df), labels_df)
            )
    assert len(jobs) == 1


def test_loosely_connected_cliques_form_communities_regardless_of_row_order(grouped):
    labels = validate_communities(grouped["cliques"], CLIQUES)
    assert labels == {id: id // 10 * 10 for id in labels}
    assert dict(collect_tuples(grouped["reordered"], "id", "community_id")) == labels


def test_star_graph_forms_one_community(grouped):
    assert set(validate_communities(grouped["star"], STAR).values()) == {0}


def test_sample_communities_have_higher_modularity_than_language_groups(
    grouped, sample_dir
):
    forward_links = run_duckdb(
        sample_dir,
        "SELECT linking_channel_id, linked_channel_id FROM message_forward_links",
    )
    edges = to_undirected(zip(*forward_links.to_pydict().values()))
    channels = run_duckdb(sample_dir, "SELECT id, language_code FROM channels_to_query")
    languages = dict(zip(*channels.to_pydict().values()))
    labels = validate_communities(grouped["sample"], edges)
    assert modularity(edges, labels.get) > modularity(edges, languages.get) + 0.2


@pytest.mark.parametrize("shape", PLANTED_GRAPH_PARAMS)
def test_communities_reach_planted_partition_modularity(grouped, shape):
    edges = make_planted_partition_graph(*shape)
    labels = validate_communities(grouped[shape], edges)
    assert modularity(edges, labels.get) >= modularity(edges, lambda id: id % shape[2])


def test_chats_without_rare_users_or_with_one_common_user_yield_few_candidate_pairs(
    spark, scratch
):
    rng = random.Random(0)
    random_memberships = [
        (chat, user) for chat in range(8000) for user in rng.sample(range(2000), 20)
    ]
    skewed_memberships = [
        (-chat, user)
        for chat in range(1, 3000)
        for user in (-1, 10_000 + chat, 20_000 + chat)
    ]
    members_df = rank_members(
        make_df(spark, MEMBERSHIPS_SCHEMA, random_memberships + skewed_memberships),
        scratch,
    )
    assert find_candidate_pairs(members_df, 0.5, 0.001, scratch).count() < 15_000


def test_finds_pairs_exactly_at_similarity_threshold(spark):
    memberships = [
        (chat, chat // 2 * 100 + chat % 2 * 10 + user)
        for chat in range(800)
        for user in range(30)
    ]
    similar_pairs = collect_tuples(
        find_similar_audiences(make_df(spark, MEMBERSHIPS_SCHEMA, memberships))
    )
    assert (
        set(similar_pairs) <= {(2 * i, 2 * i + 1, 0.5) for i in range(400)}
        and len(similar_pairs) >= 396
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_audiences_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    memberships = [(rng.randrange(80), int(rng.paretovariate(0.6))) for _ in range(500)]
    audiences = defaultdict(set)
    for chat, user in memberships:
        audiences[chat].add(user)
    scored_pairs = (
        (a, b, len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    )
    similar_df = find_similar_audiences(
        make_df(spark, MEMBERSHIPS_SCHEMA, memberships), threshold
    )
    assert (
        collect_tuples(similar_df)
        == [pair for pair in scored_pairs if pair[2] >= threshold]
        != []
    )
