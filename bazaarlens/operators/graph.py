"""Connected components of large undirected graphs, and the groups built on them.

Components use the alternating large-star / small-star rounds of Kiveris et
al. (2014, "Connected Components in MapReduce and Beyond"). Each round is a
partial ``min`` per node and one join, so a hub with millions of neighbours
never gathers its neighbour list in one task; rounds stop when every edge
points at a root, after O(log^2 n) rounds. The edge set is checkpointed every
round to cut lineage, in the folder named by ``spark.checkpoint.dir``.

Groups of duplicates are linked as stars (each member to its group's smallest
id), never as all pairs within a group.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.expr import normalize_text
from bazaarlens.session import ensure_checkpoint_dir, tasks_for


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (hi, lo) pairs with hi > lo; self loops dropped."""
    return edges.select(F.greatest("src", "dst").alias("hi"),
                        F.least("src", "dst").alias("lo")).where(
        F.col("hi") != F.col("lo")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # m(u): smallest of u and its neighbours; every larger neighbour v of u links to m(u).
    smallest = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    out = edges.join(smallest, edges.lo == smallest.u, "left").select(
        F.col("hi").alias("src"), F.coalesce(F.least("m", "lo"), F.col("lo")).alias("dst"))
    # Repeated edges are harmless to the small-star step, which removes them.
    return out.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")) \
        .where(F.col("hi") != F.col("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    # For u with smaller neighbours N(u): link u and all of N(u) to min(N(u)).
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(smallest, "hi")
    out = joined.select(F.col("lo").alias("src"), F.col("m").alias("dst")).unionByName(
        joined.select(F.col("hi").alias("src"), F.col("m").alias("dst")))
    return _canonical(out)


def _materialize(edges: DataFrame) -> DataFrame:
    """Persist, then checkpoint: the round is computed once and its lineage cut.

    Few edges go to few files, however many partitions the joins have.
    """
    edges.persist(StorageLevel.MEMORY_AND_DISK)
    return edges.coalesce(tasks_for(edges)).checkpoint()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node id.

    ``edges`` has columns src and dst of one comparable type.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    staged = _canonical(edges)
    current = _materialize(staged)
    staged.unpersist()
    for _ in range(max_rounds):
        staged = _small_star(_large_star(current))
        nxt = _materialize(staged)
        staged.unpersist()
        current.unpersist()
        current = nxt
        # Converged when the edges form stars: no edge's lower end is the upper
        # end of another edge, and every upper end has a single lower end.
        chained = nxt.join(nxt.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi")
        forked = nxt.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        pending = chained.select(F.lit(1).alias("x")).unionByName(forked.select(F.lit(1).alias("x")))
        if pending.limit(1).count() == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots)


def with_sizes(components: DataFrame, node: str, comp: str, size: str) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias(size))
    return components.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias(comp), F.col(size))


def star_edges(df: DataFrame, node: str, group_key: str) -> DataFrame:
    """Edges from every member of a group to the group's smallest node id."""
    keyed = df.where(F.col(group_key).isNotNull()).select(node, group_key)
    smallest = keyed.groupBy(group_key).agg(F.min(node).alias("_root"))
    return keyed.join(smallest, group_key).where(F.col(node) != F.col("_root")).select(
        F.col(node).alias("src"), F.col("_root").alias("dst"))


def duplicate_groups_connected(listings: DataFrame, min_description_chars: int = 20) -> DataFrame:
    """Listings linked, directly or through others, by equal normalised title or description."""
    # Both keys are normalised once; each star needs them twice (group minimum
    # and join back), so the projection is kept until the components are built.
    desc = normalize_text("description")
    normed = listings.select(
        "listing_id", normalize_text("title").alias("title_norm"),
        F.when(F.char_length(desc) >= min_description_chars, desc).alias("description_norm")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    edges = star_edges(normed, "listing_id", "title_norm").unionByName(
        star_edges(normed, "listing_id", "description_norm"))
    components = connected_components(edges)
    normed.unpersist()
    return with_sizes(components, "listing_id", "group_id", "group_size")


def trade_graph_components(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Users connected through bookings between buyers and sellers."""
    edges = bookings.select("listing_id", F.col("buyer_id").alias("src")).join(
        listings.select("listing_id", F.col("seller_id").alias("dst")), "listing_id").select(
        "src", "dst")
    return with_sizes(connected_components(edges), "user_id", "component_id", "component_size")
