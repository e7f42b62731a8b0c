"""Graph algorithms implemented as iterative joins.

State is checkpointed to shared storage between iterations, which truncates lineage and limits
recomputation after executor loss. Every join can split a skewed key, so no single task receives
all the edges of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.operators.skew import lookup_join
from regmill.storage import Scratch

CHECKPOINT_INTERVAL = 5


def find_roots(links: DataFrame) -> DataFrame:
    """Follow `parent` links to find the `root` and `depth` of each distinct `node`.

    A parent with no row of its own is treated as a root, with `root_is_node` false. All three
    columns are null for nodes that lead into a cycle. Other columns are preserved. Uses pointer
    jumping: each iteration doubles the distance covered and advances only the unresolved paths.
    """
    scratch = Scratch.new(links.sparkSession, "roots")
    links = (scratch / "links").store(links)
    initial_state = {
        "root": F.col("parent"),
        "depth": F.lit(1).cast("long"),
        "ended": F.lit(False),
    }
    active = links.filter("parent IS NOT NULL").withColumns(initial_state)
    resolved, active_counts = active.limit(0), []
    # A finite chain has a node at every depth, so if an iteration resolves none, only cycles remain.
    while not active_counts or active_counts[-1] not in (0, *active_counts[:-1]):
        advanced = (scratch / str(len(active_counts))).store(
            _jump_pointers(active, active.unionByName(resolved))
        )
        active = advanced.filter("NOT ended")
        resolved = resolved.unionByName(advanced.filter("ended"))
        active_counts.append(active.count())

    root_state = {"root": F.col("node"), "depth": F.lit(0), "root_is_node": F.lit(True)}
    roots = links.filter("parent IS NULL").withColumns(root_state)
    resolved = lookup_join(
        resolved, roots.select("root", "root_is_node"), ["root"], "left"
    )
    rooted_nodes = roots.unionByName(
        resolved.drop("ended").fillna({"root_is_node": False})
    )
    return rooted_nodes.unionByName(
        active.select(*links.columns), allowMissingColumns=True
    )


def _jump_pointers(active_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each active path by its current ancestor's path, or mark it ended if there is none."""
    ancestor_paths = all_paths.select(
        F.struct("root", "depth", "ended").alias("onward"), F.col("node").alias("root")
    )
    extended = lookup_join(active_paths, ancestor_paths, ["root"], "left").withColumns(
        {
            "root": F.coalesce("onward.root", "root"),
            "depth": F.col("depth") + F.coalesce("onward.depth", F.lit(0)),
            "ended": F.coalesce("onward.ended", F.lit(True)),
        }
    )
    return extended.drop("onward")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each (`high`, `low`) edge into two (`node`, `neighbour`) rows, one per direction."""
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (("high", "low"), ("low", "high"))
    )
    return edges.select(
        F.inline(F.array(*directions)), *edges.drop("high", "low").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node ID in its `component`.

    Edges must be distinct, with high > low. Uses the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which rewires edges
    without increasing their count until each component is a star.
    """
    scratch = Scratch.new(edges.sparkSession, "components")
    edges = (scratch / "0").store(edges.select("high", "low"))
    iteration = 0
    while not _is_star_forest(edges):
        edges = (scratch / str(iteration + 1)).store(_small_star(_large_star(edges)))
        (scratch / str(iteration)).discard()
        iteration += 1
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return members.unionByName(centres.distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_smaller_neighbour = F.bool_or(F.col("neighbour") < F.col("node"))
    is_inner = (has_smaller_neighbour & (F.count("*") > 1)).alias("is_inner")
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner)
        .filter("is_inner")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the `strength` (total edge `weight`) and PageRank `score` of each `node`.

    Edges are undirected, so there are no dangling nodes and the scores sum to 1.
    """
    scratch = Scratch.new(edges.sparkSession, "page-rank")
    directed_edges = (scratch / "arcs").store(symmetrize_edges(edges))
    strengths = directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    node_count = max(strengths.count(), 1)
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    next_score = ((1 - damping) / node_count + damping * incoming_score).alias("score")
    scores = strengths.withColumn("score", F.lit(1 / node_count))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = (scratch / str(iteration)).store(scores)
        # The edge shuffle is reused and never sorted, so each iteration shuffles only partial sums.
        contributions = lookup_join(
            directed_edges, scores.hint("shuffle_hash"), ["node"]
        )
        by_destination = contributions.groupBy(F.col("neighbour").alias("node"))
        scores = by_destination.agg(next_score, F.sum("weight").alias("strength"))
    return scores.select("node", "strength", "score")
