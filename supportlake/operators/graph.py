"""Graph operators on memberships, never on materialised pairs.

Investors that share an email, an entity or a fund are linked through that
shared *group*, so the graph is stored as (node, group) memberships: a group
of n members costs n rows instead of n^2 pair edges, and one group holding a
third of all nodes stays one aggregate key, combined map-side.

``component_roots`` finds connected components of a list of edges by
alternating two steps until nothing changes. In the first, each node links its
larger neighbours to the smallest node it knows; in the second, it does so
with its smaller neighbours and itself. Paths fold up, so that a chain of n
nodes takes about log(n) rounds. The edges are stored after each round, those of
the round before are removed, and a count and a checksum are all that reaches the driver.

``nearest_sources`` spreads from many starting nodes at once, one link further in
each round. Only nodes reached in the last round and groups not yet passed take
part, so all rounds together read each membership a few times.

``label_propagation`` finds communities on a weighted bipartite graph: groups
and nodes in turn adopt the label with the largest total weight among their
neighbours, keeping their own label unless another one weighs more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import remove_own_dir, run_dir, shared_dir
from .ranking import best_per_group


def component_roots(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach; nodes without a link have no row."""
    spark, folders = edges.sparkSession, []

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        folders.append(run_dir(spark, "component-links"))
        df.where("u > v").distinct().write.parquet(folders[-1])
        if len(folders) > 1:
            remove_own_dir(spark, folders.pop(0))
        df = spark.read.parquet(folders[-1])
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    links, mark = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    while mark[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = mark
        links, mark = stored(smaller.unionByName(least.withColumnRenamed("m", "v")))
        if mark == before:
            break
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def connected_components(nodes: DataFrame, node: str, memberships: DataFrame, group: str) -> DataFrame:
    """(node, component_id, component_size): component_id is the smallest node id in the component.

    ``memberships`` holds (node, group) rows; nodes sharing a group are linked.
    Nodes without memberships are components of their own.
    """
    members = memberships.select(F.col(node).alias("_n"), F.col(group).alias("_g")).where(
        F.col("_n").isNotNull() & F.col("_g").isNotNull())
    first = members.groupBy("_g").agg(F.min("_n").alias("_first"))
    roots = component_roots(members.join(first, "_g"), "_n", "_first")
    labels = (nodes.select(F.col(node).alias("_n")).distinct().join(roots, F.col("_n") == F.col("node"), "left")
                   .select("_n", F.coalesce("root", "_n").alias("_label")))
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "_label").select(F.col("_n").alias(node), F.col("_label").alias("component_id"),
                                              "component_size")


def nearest_sources(sources: DataFrame, memberships: DataFrame, node: str, group: str) -> DataFrame:
    """(node, hops, source): the fewest links from each node to one of ``sources``, and the smallest such source.

    Nodes that share a group are linked. Sources are at distance 0 from
    themselves; nodes that no source reaches have no row.
    """
    shared_dir(memberships.sparkSession)
    open_groups = memberships.select(F.col(node).alias("_n"), F.col(group).alias("_g")).dropna().distinct().checkpoint()
    last = sources.select(F.col(node).alias("_n"), F.col(node).alias("_s"), F.lit(0).alias("_h")).dropna().distinct().checkpoint()
    reached = last
    while last.limit(1).count():
        passed = open_groups.join(last, "_n").groupBy("_g").agg(F.min("_s").alias("_s"), (F.min("_h") + 1).alias("_h")).checkpoint()
        found = open_groups.join(passed, "_g").groupBy("_n").agg(F.min("_s").alias("_s"), F.min("_h").alias("_h"))
        last = found.join(reached, "_n", "left_anti").checkpoint()
        reached = reached.unionByName(last).checkpoint()
        open_groups = open_groups.join(passed, "_g", "left_anti").checkpoint()
    return reached.select(F.col("_n").alias(node), F.col("_h").alias("hops"), F.col("_s").alias("source"))


def label_propagation(edges: DataFrame, node: str, group: str, weight: str) -> DataFrame:
    """(node, community): weighted label propagation on a bipartite node-group graph.

    Starts with every group labelled by its own key. Nodes and groups take
    turns: each adopts the label of the largest total weight among its
    neighbours, ties going to the label it has, then to the smallest. No turn
    lowers the weight of edges whose ends agree, and a label changes only if
    that weight grows, so the loop ends; it stops when a round changes nothing.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("_n"), F.col(group).cast("string").alias("_g"),
                     F.col(weight).cast("double").alias("_w")).where(F.col("_w") > 0).checkpoint()

    def turn(own: DataFrame | None, key: str, other: DataFrame, other_key: str) -> DataFrame:
        votes = e.join(other, other_key).groupBy(key, "_label").agg(F.sum("_w").alias("_v"))
        if own is None:
            return best_per_group(votes, [key], [-F.col("_v"), F.col("_label")], ["_label"]).withColumn("_moved", F.lit(True)).checkpoint()
        votes = votes.join(own.select(key, F.col("_label").alias("_old")), key)
        best = best_per_group(votes, [key], [-F.col("_v"), F.col("_label") != F.col("_old"), F.col("_label")], ["_label", "_old"])
        return best.select(key, "_label", (F.col("_label") != F.col("_old")).alias("_moved")).checkpoint()

    groups = e.select("_g", F.col("_g").alias("_label")).distinct().checkpoint()
    nodes = turn(None, "_n", groups, "_g")
    while True:
        groups = turn(groups, "_g", nodes.drop("_moved"), "_n")
        moved = groups.where("_moved").limit(1).count()
        groups = groups.drop("_moved")
        nodes = turn(nodes.drop("_moved"), "_n", groups, "_g")
        if not moved and not nodes.where("_moved").limit(1).count():
            return nodes.select(F.col("_n").alias(node), F.col("_label").alias("community"))
