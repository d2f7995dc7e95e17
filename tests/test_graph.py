"""Connected components against union-find, and the groups built on them."""

from __future__ import annotations

import random

from bazaarlens.operators import graph

from tables import day, frames


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in comps.values() for x in m}


def components(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    out = graph.with_sizes(graph.connected_components(df), "n", "c", "s").collect()
    return {r.n: (r.c, r.s) for r in out}


def test_random_graph_chain_and_hub_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]          # a long chain
    edges += [(5000, 5001 + i) for i in range(200)]             # one hub
    edges += [(7000, 7000)]                                     # a self loop only
    want = union_find([(a, b) for a, b in edges if a != b])
    assert components(spark, edges) == want


def test_few_edges_are_kept_in_few_files(spark):
    cores = spark.sparkContext.defaultParallelism
    edges = spark.range(100).selectExpr("id + 1 AS hi", "id AS lo").repartition(5 * cores)
    kept = graph._materialize(edges)
    assert kept.count() == 100 and kept.rdd.getNumPartitions() <= cores


def test_duplicate_groups_link_titles_and_descriptions_transitively(spark):
    # Made-up listings: 1-2 share a title, 2-3 share a long description,
    # 4 and 5 share only a short description, 6 stands alone.
    long_text = "Very long shared description of a cat tower"
    rows = [
        (1, 10, 1, 1, "Cat tower", None, None, day(0), "active", 1),
        (2, 11, 1, 1, " cat  TOWER", long_text, None, day(1), "active", 1),
        (3, 12, 1, 1, "Other", long_text.upper(), None, day(2), "active", 1),
        (4, 13, 1, 1, "Four", "short", None, day(3), "active", 1),
        (5, 14, 1, 1, "Five", "short", None, day(4), "active", 1),
        (6, 15, 1, 1, "Six", "unique words here and there", None, day(5), "active", 1),
    ]
    t = frames(spark, listings=rows)
    got = {r.listing_id: (r.group_id, r.group_size)
           for r in graph.duplicate_groups_connected(t.listings).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_trade_graph_ignores_self_bookings_and_unknown_listings(spark):
    listings = [(1, 100, 1, 1, "a", None, None, day(0), "active", 1),
                (2, 200, 1, 1, "b", None, None, day(0), "active", 1)]
    bookings = [(1, 1, 300, None, day(1), "confirmed"), (2, 2, 300, None, day(1), "confirmed"),
                (3, 1, 100, None, day(1), "confirmed"), (4, 99, 400, None, day(1), "confirmed")]
    t = frames(spark, listings=listings, view_bookings=bookings)
    got = {r.user_id: (r.component_id, r.component_size)
           for r in graph.trade_graph_components(t.view_bookings, t.listings).collect()}
    assert got == {100: (100, 3), 200: (100, 3), 300: (100, 3)}
