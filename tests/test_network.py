"""Tests for the graph algorithms, compared with in-memory reference implementations that enumerate all pairs."""

import random
from collections import Counter, defaultdict
from functools import partial, reduce
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import assert_rows, run_sql, make_track_rows, write_tables
from trackmill.concurrency import run_concurrently
from trackmill.operators import skew
from trackmill.operators.hubs import build_edges
from trackmill.operators.network import casts, components, core, pagerank
from trackmill.queries import hubs_sql, network
from trackmill.sources.tables import read_tracks


class Graph:
    def __init__(self, data_dir):
        self.tracks = defaultdict(set)
        self.casts = defaultdict(set)
        for edge in run_sql(data_dir, hubs_sql.ARTIST_TRACK_EDGES).to_pylist():
            self.tracks[edge["artist"]].add(edge["track_id"])
            self.casts[edge["track_id"]].add(edge["artist"])
        self.links = {artist: Counter() for artist in self.tracks}
        for track_artists in self.casts.values():
            for a, b in permutations(track_artists, 2):
                self.links[a][b] += 1

    def distances(self, source):
        hops, queue = {source: 0}, [source]
        for artist in queue:
            for neighbour in self.links[artist].keys() - hops.keys():
                hops[neighbour] = hops[artist] + 1
                queue.append(neighbour)
        return hops


def write_collaboration_tables(folder, artist_lists):
    tracks = make_track_rows(
        {"track_id": f"t{n}", "artists": ";".join(artists)}
        for n, artists in enumerate(artist_lists)
    )
    return write_tables(folder, tracks=tracks)


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a graph with a hub, a chain in name order, overlapping cliques, a duet-only k-core and isolated artists."""
    rng = random.Random(3)
    clique_artists = [f"c{n:03}" for n in range(150)]
    artist_lists = (
        [["hub", name] for name in clique_artists[::7]]
        + [["hub"]] * 30
        + [clique_artists[:90], clique_artists[60:140], clique_artists[130:]]
    )
    artist_lists += pairwise(["hub", *(f"chain{n:02}" for n in range(9))])
    artist_lists += [
        *combinations("abcdef", 2),
        ["a", "g", "h"],
        ["b", "c", "g"],
        ["g", "h", "i", "d", "a"],
    ]
    artist_lists += [
        rng.sample([f"r{n}" for n in range(40)], rng.choice([2, 2, 3]))
        for _ in range(70)
    ]
    artist_lists += [["solo", "solo", ""], ["～", "\U0001f3b8"], ["～", "\U0001f3b8"]]
    return write_collaboration_tables(tmp_path_factory.mktemp("shapes"), artist_lists)


@pytest.fixture(scope="module", params=["small_dir", "shapes_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, shapes_dir):
    """Run all five algorithms concurrently. For `shapes_dir`, treat keys with more than ten rows as skewed."""
    with pytest.MonkeyPatch.context() as patch:
        if data_dir == shapes_dir:
            patch.setattr(skew, "ROWS_PER_SLICE", 10)
        return run_concurrently(
            spark,
            components=partial(network.artist_components, spark, data_dir),
            hops=partial(network.hops_from_top_hub, spark, data_dir),
            core=partial(network.collaboration_core, spark, data_dir),
            pagerank=partial(network.artist_pagerank, spark, data_dir),
            communities=partial(network.artist_communities, spark, data_dir),
        )


def test_components(data_dir, results):
    graph, expected = Graph(data_dir), []
    for artist in graph.links:
        members = graph.distances(artist)
        expected.append(
            (
                artist,
                min(members),
                len(members),
                len(set().union(*(graph.tracks[m] for m in members))),
            )
        )
    assert_rows(results["components"], expected)


def test_components_of_long_chains(spark, monkeypatch):
    # Each chain is too long to fit in a single block of edges.
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 5_000)
    edges = spark.range(90_000).selectExpr(
        "id % 3 chain", "id div 3 place", "explode(array(id, id + 3)) track"
    )
    edges = edges.selectExpr(
        "format_string('%d-%05d', chain, place) artist", "string(track) track_id"
    )
    actual_df = (
        components.artist_components(edges)
        .groupBy("component", "n_artists", "n_tracks")
        .count()
    )
    assert_rows(
        actual_df, [(f"{chain}-00000", 30_000, 30_001, 30_000) for chain in range(3)]
    )


def test_hops(data_dir, results):
    graph = Graph(data_dir)
    source = max(
        graph.tracks,
        key=lambda artist: (len(graph.tracks[artist]), artist),
        default=None,
    )
    hops = graph.distances(source) if source else {}
    predecessors = {
        artist: [p for p in graph.links[artist] if hops[p] < hops[artist]]
        for artist in hops
    }
    expected = [
        (artist, hops.get(artist), min(predecessors.get(artist, []), default=None))
        for artist in graph.links
    ]
    assert_rows(results["hops"], expected)


def test_k_core(data_dir, results):
    links = Graph(data_dir).links
    members = set(links)
    while low_degree_artists := {
        artist for artist in members if len(links[artist].keys() & members) < 5
    }:
        members -= low_degree_artists
    expected = [
        (artist, len(links[artist].keys() & members), len(links[artist]))
        for artist in members
    ]
    assert_rows(results["core"], expected)


def test_pagerank(data_dir, results):
    links = Graph(data_dir).links
    names = sorted(links)
    result = sorted(results["pagerank"].collect())
    assert [(row.artist, row.n_links) for row in result] == [
        (name, len(links[name])) for name in names
    ]
    if names:
        weights = np.array(
            [[links[a][b] if links[a] else 1 for b in names] for a in names],
            dtype=float,
        )
        transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
        expected = np.linalg.solve(
            np.eye(len(names)) - 0.85 * transition_matrix,
            np.full(len(names), 0.15 / len(names)),
        )
        np.testing.assert_allclose([row.score for row in result], expected, rtol=1e-3)
        assert sum(row.score for row in result) == pytest.approx(1, abs=1e-9)


def test_pagerank_iterations_do_not_grow_with_hub_degree(spark, scratch_tables):
    table_counts = []
    for n_chains in (20, 20_000):
        # Attach chains of one to three artists to a single hub.
        duets = spark.range(n_chains).selectExpr(
            "id", "explode(sequence(0, id % 3)) place"
        )
        endpoints_expr = "explode(array(IF(place = 0, 'hub', concat(id, '-', place)), concat(id, '-', place + 1))) artist"
        scratch_tables.clear()
        pagerank.artist_pagerank(
            casts.ArtistNetwork.of(
                duets.selectExpr(endpoints_expr, "concat(id, '/', place) track_id")
            )
        )
        table_counts.append(sum("mass" in table.columns for table in scratch_tables))
    assert table_counts[1] <= table_counts[0]


def compute_community_weights(graph, labels):
    """Return the edge weight for each pair of communities. A shared track adds a total weight of 1 per artist."""
    weights = defaultdict(Counter)
    for track_artists in graph.casts.values():
        for a, b in permutations(track_artists, 2):
            weights[labels[a]][labels[b]] += 1 / (len(track_artists) - 1)
    return weights


def compute_modularity(graph, labels):
    weights = compute_community_weights(graph, labels)
    total = sum(row.total() for row in weights.values())
    return sum(
        row[name] / total - (row.total() / total) ** 2 for name, row in weights.items()
    )


def find_greedy_communities(graph):
    """Repeatedly merge the pair of communities with the largest modularity gain until no merge improves it."""
    names = sorted(graph.links)
    pair_weights = compute_community_weights(graph, {name: name for name in names})
    weights = np.array([[pair_weights[a][b] for b in names] for a in names])
    labels = np.arange(len(names))
    while True:
        volumes = weights.sum(axis=1)
        gains = np.triu(weights - np.outer(volumes, volumes) / volumes.sum(), 1)
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            return dict(zip(names, labels))
        labels[labels == source] = target
        for view in (weights, weights.T):
            view[target] += view[source]
            view[source] = 0


def test_communities_have_high_internal_weight_and_modularity(data_dir, results):
    graph = Graph(data_dir)
    result = {row.artist: row for row in results["communities"].collect()}
    assert result.keys() == graph.links.keys()
    members = defaultdict(set)
    internal_weight = Counter()
    volume = Counter()
    for artist, row in result.items():
        members[row.community].add(artist)
    for track_artists in graph.casts.values():
        for a, b in permutations(track_artists, 2):
            volume[result[a].community] += 1 / (len(track_artists) - 1)
            internal_weight[result[a].community] += (
                result[a].community == result[b].community
            ) / (len(track_artists) - 1)
    for name, artists in members.items():
        row = result[name]
        assert artists <= graph.distances(name).keys()
        assert name == max(
            artists, key=lambda artist: (len(graph.tracks[artist]), artist)
        )
        assert (row.n_artists, row.n_tracks) == (
            len(artists),
            len(set().union(*(graph.tracks[a] for a in artists))),
        )
        assert row.internal_share == (
            pytest.approx(internal_weight[name] / volume[name])
            if volume[name]
            else None
        )
    if volume:
        assert internal_weight.total() / volume.total() > 0.8
        modularity = compute_modularity(
            graph, {artist: row.community for artist, row in result.items()}
        )
        assert modularity >= 0.97 * compute_modularity(
            graph, find_greedy_communities(graph)
        )


def test_no_merge_of_final_duet_communities_improves_modularity(
    spark, scratch_tables, tmp_path
):
    rng = random.Random(5)
    duets = [
        [f"a{n}", f"a{(n + rng.randint(1, 6)) % 200}"]
        for n in rng.choices(range(200), k=500)
    ]
    data_dir = write_collaboration_tables(tmp_path, duets + [["busy", "pair"]] * 3000)
    labels = {
        row.artist: row.community
        for row in network.artist_communities(spark, data_dir).collect()
    }
    weights = compute_community_weights(Graph(data_dir), labels)
    total = sum(row.total() for row in weights.values())
    assert all(
        weights[a][b] * total <= weights[a].total() * weights[b].total()
        for a, b in combinations(weights, 2)
    )
    assert sum(table.folder.exists() for table in scratch_tables) <= 5


def test_communities_do_not_broadcast_tables_that_scale_with_graph_size(
    spark, monkeypatch, capsys, tmp_path
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer._df.explain() or write_parquet(writer, path),
    )
    result = network.artist_communities(
        spark, write_collaboration_tables(tmp_path, ["abc", "def"] * 4 + ["cd"])
    )
    result.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert any("Join" in line for line in plan_lines)
    assert all(
        "LocalTableScan" in child
        for parent, child in pairwise(plan_lines)
        if "BroadcastExchange" in parent
    )
    assert_rows(result.select("artist", "community"), list(zip("abcdef", "cccddd")))


def test_bfs_and_k_core_scratch_tables_shrink_each_iteration(
    spark, scratch_tables, tmp_path
):
    data_dir = write_collaboration_tables(
        tmp_path, [["a0"], ["a0"], *pairwise(f"a{n}" for n in range(6))]
    )
    network.hops_from_top_hub(spark, data_dir)
    core.find_k_core_members(
        casts.ArtistNetwork.of(build_edges(read_tracks(spark, data_dir))), 2
    )
    bfs_tables = [table for table in scratch_tables if "via" in table.columns]
    k_core_tables = [table for table in scratch_tables if "partner" in table.columns]
    assert [table.n_rows for table in bfs_tables] == [10, 8, 6, 4, 2, 0]
    assert [table.n_rows for table in k_core_tables] == [10, 6, 2, 0]
    assert not any(table.folder.exists() for table in bfs_tables + k_core_tables)


def test_shared_hub_does_not_merge_distinct_communities(spark, tmp_path):
    artists_by_genre = {
        genre: [f"{genre}{n}" for n in range(6)]
        for genre in ("folk", "jazz", "punk", "soul")
    }
    listings = [
        {
            "artists": ";".join(track_artists),
            "track_genre": genre.title(),
            "energy": index / 10,
        }
        for index, (genre, artists) in enumerate(artists_by_genre.items())
        for track_artists in [
            *combinations(artists, 2),
            *combinations(artists, 3),
            *(["hub", name] for name in artists[:3]),
        ]
    ]
    tracks = make_track_rows(
        listing | {"track_id": f"t{n}"} for n, listing in enumerate(listings)
    )
    data_dir = write_tables(tmp_path, tracks=tracks)
    result = {
        row.artist: row for row in network.artist_communities(spark, data_dir).collect()
    }
    for index, (genre, artists) in enumerate(artists_by_genre.items()):
        assert len({result[artist].community for artist in artists}) == 1
        assert result[artists[0]].top_genre == genre
        assert result[artists[0]].avg_energy == pytest.approx(index / 10, abs=0.05)


def test_large_cliques_are_not_expanded_into_pairs(spark):
    # Two overlapping tracks with 40,000 artists each would expand to three billion pairs.
    artist_id_ranges = {
        "first": (0, 40_000, 1),
        "second": (20_000, 60_000, 1),
        "duet": (0, 60_000, 59_999),
        "trio": (0, 3, 1),
    }
    edge_dfs = [
        spark.range(*ids).selectExpr("string(id) artist", f"'{name}' track_id")
        for name, ids in artist_id_ranges.items()
    ]
    graph = casts.ArtistNetwork.of(reduce(DataFrame.union, edge_dfs))
    degree_distribution = pagerank.artist_pagerank(graph).groupBy("n_links").count()
    assert_rows(degree_distribution, [(39_999, 39_998), (40_000, 2), (59_999, 20_000)])
    assert core.find_k_core_members(graph, 5).count() == 60_000


def test_count_links_avoids_pair_expansion_when_clique_memberships_all_differ(
    spark, scratch_tables
):
    # All artists share one track, and artist i is also on track b for every set bit b of i.
    edges = spark.range(20_000).selectExpr(
        "string(id) artist", "id", "explode(sequence(-1, 14)) bit"
    )
    edges = edges.filter("bit = -1 OR shiftright(id, bit) % 2 = 1").selectExpr(
        "artist", "string(bit) track_id"
    )
    assert_rows(
        casts.count_links(casts.ArtistNetwork.of(edges)).groupBy("n_links").count(),
        [(19_999, 20_000)],
    )
    assert max(table.n_rows for table in scratch_tables) == edges.count()


def test_count_links_deduplicates_across_overlapping_cliques_of_any_size(
    spark, many_tasks, tmp_path
):
    rng = random.Random(6)
    names = [f"a{n}" for n in range(400)]
    data_dir = write_collaboration_tables(
        tmp_path,
        [rng.sample(names, size) for size in [*range(28, 44), 120, *[2, 3] * 200]],
    )
    link_counts = casts.count_links(
        casts.ArtistNetwork.of(build_edges(read_tracks(spark, data_dir)))
    )
    assert_rows(
        link_counts,
        [
            (artist, len(links))
            for artist, links in Graph(data_dir).links.items()
            if links
        ],
    )
