"""Near-duplicate document clustering with a chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node
samples MinHash permutations and, for each one, routes a document to the child keyed by its MinHash
value. Similar documents tend to share nodes. Small nodes are compared exhaustively on the full
shingle sets, and independent trees recover the pairs that a single tree misses.

Two optimizations keep large duplicate groups cheap. Identical shingle sets are deduplicated before
the trees are built. Near-identical documents, which branching would not separate, are linked slice
by slice, after which a node only needs to compare the members outside its largest known group.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.llm.frames import map_texts, split_by_id_bitmap, with_struct_fields
from regmill.llm.shingle_sets import NUM_MINHASHES, ShingleSets
from regmill.llm.words import list_array, struct_array
from regmill.operators.graph import connected_components
from regmill.operators.skew import lookup_join, with_group_aggregates
from regmill.session import get_task_count
from regmill.storage import Scratch, materialize

# When sizing a node, a long document counts as several short ones.
SHINGLES_PER_WEIGHT = 2_048

_CELL_KEYS = ("anchor", "slices", "block", "slice")


@dataclass(frozen=True)
class ChosenPathConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least `min_percent`.

    The tree count is chosen so that a pair exactly at the threshold is found with probability
    `recall`, even at maximum depth. Most pairs are compared after the first pass, where the miss
    probability is orders of magnitude lower. Large nodes are compared in blocks of `leaf_weight`.
    The last pass compares all remaining nodes, so no pair is skipped because of node size.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.995
    leaf_weight: int = 256
    levels_per_pass: int = 3
    passes: int = 4

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.leaf_weight,
            self.levels_per_pass,
            self.passes,
        )
        if min(sizes) < 1 or not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(f"{self} is out of range")

    @property
    def children(self) -> float:
        """Permutations per node, such that a pair at the threshold shares one child on average."""
        return 100 / self.min_percent

    @property
    def trees(self) -> int:
        depth = self.passes * self.levels_per_pass
        return next(
            n for n in count(1) if self.miss_probability(n, depth) <= 1 - self.recall
        )

    def miss_probability(self, trees: int, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no node at `depth` in any tree.

        All trees sample from the same NUM_MINHASHES permutations, so this is an expectation over
        the number of MinHash values the pair has in common.
        """
        similarity, (whole, fraction) = self.min_percent / 100, divmod(self.children, 1)
        match_counts = np.arange(1, NUM_MINHASHES + 1)
        coefficients = np.array(
            [math.comb(NUM_MINHASHES, n) for n in match_counts], float
        )
        binomial_pmf = (
            coefficients
            * similarity**match_counts
            * (1 - similarity) ** (NUM_MINHASHES - match_counts)
        )
        survival = np.ones(NUM_MINHASHES)
        for _ in range(depth):
            branch_miss_prob = 1 - survival * match_counts / NUM_MINHASHES
            survival = 1 - branch_miss_prob**whole * (
                1 - fraction + fraction * branch_miss_prob
            )
        return float(binomial_pmf @ (1 - survival) ** trees)


def group_near_duplicates(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Words are split on ASCII whitespace, with A-Z lowercased. `component_id` is the minimum id in the
    connected component, and the document with that id is kept. A text shorter than a shingle counts
    as one shingle. Rows with no words, null text or a null id are never linked and are kept. Texts
    are compared in full. Duplicate rows get the same result, and sharing an id does not link two
    texts. Other columns are ignored.
    """
    component = F.col("first.doc_id")
    return _assign_duplicate_groups(documents, search).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def deduplicate_documents(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `group_near_duplicates` group, with all columns.

    Exact duplicate rows are reduced to one. Rows with a null id are always kept, as are unrelated
    texts that share an id.
    """
    keys = ["doc_id", "row_hash"]
    is_first = F.col("first.row_hash") == F.col("row_hash")
    key_counts = (
        _assign_duplicate_groups(documents, search)
        .groupBy(*keys, is_first.alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "duplicates"
    )
    candidates, non_candidates = split_by_id_bitmap(documents, duplicate_keys)
    candidates = candidates.select("doc_id", _row_hash(), F.struct("*").alias("row"))
    candidates = materialize(candidates, "suspects")
    unique = lookup_join(candidates, duplicate_keys, keys, "anti")
    repeated = lookup_join(candidates, duplicate_keys.filter("is_first"), keys, "semi")
    return non_candidates.union(
        unique.union(repeated.dropDuplicates(keys)).select("row.*")
    )


def _row_hash() -> Column:
    """Hash `doc_id` and `text` to distinguish different texts that share an id."""
    return F.xxhash64("doc_id", F.col("text").cast("string")).alias("row_hash")


def _assign_duplicate_groups(
    documents: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Return each row's `doc_id`, `row_hash`, `n_shingles` and group representative (`first`)."""
    scratch = Scratch.new(documents.sparkSession, "near-duplicates")
    work_dir = scratch / "work"
    texts = documents.select(
        "doc_id", _row_hash(), F.col("text").cast("string").alias("text")
    )
    sketches = (work_dir / "sketches").store(
        _compute_sketches(texts, search.shingle_words)
    )
    is_linkable = (F.col("n_shingles") > 0) & F.isnotnull("doc_id")
    linkable = sketches.filter(is_linkable)
    unique_sets = linkable.groupBy("fingerprint", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("row_hash", "doc_id").alias("row_hash"),
    )
    # Materialize the generated ids so they stay stable across task retries.
    unique_sets = (work_dir / "sets").store(
        unique_sets.withColumn("member", F.monotonically_increasing_id())
    )

    duplicate_hashes = linkable.groupBy("row_hash").count().filter("count > 1")
    candidates, non_candidates = split_by_id_bitmap(
        texts.drop("doc_id"), duplicate_hashes, "row_hash"
    )
    groups = _find_similar_groups(
        unique_sets, non_candidates.union(candidates.distinct()), search, work_dir
    )
    row_key = F.struct("doc_id", "row_hash")
    linked = with_group_aggregates(
        unique_sets.join(groups, "member"), ["group"], first=F.min(row_key)
    )
    representatives = unique_sets.join(
        linked.select("member", "first"), "member", "left"
    ).select("fingerprint", F.coalesce("first", row_key).alias("first"))
    first = F.when(is_linkable, F.col("first")).otherwise(row_key).alias("first")
    result = lookup_join(sketches, representatives, ["fingerprint"], "left")
    result = (scratch / "result").store(
        result.select("doc_id", "row_hash", "n_shingles", first)
    )
    work_dir.discard()
    return result


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_block(block: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(block, shingle_words)
        high, low = shingle_sets.fingerprints().T
        return struct_array(
            n_shingles=shingle_sets.sizes(),
            fingerprint=struct_array(high=high, low=low),
            signature=list_array(
                np.arange(len(block) + 1) * NUM_MINHASHES,
                shingle_sets.signatures().ravel(),
            ),
        )

    schema = "n_shingles long, fingerprint struct<high: long, low: long>, signature array<int>"
    return with_struct_fields(texts, map_texts(sketch_block, schema)).drop("text")


def _find_similar_groups(
    unique_sets: DataFrame,
    texts: DataFrame,
    search: ChosenPathConfig,
    work_dir: Scratch,
) -> DataFrame:
    """Map each linked `member` to its `group`, identified by the group's minimum member id.

    `texts` must contain exactly one text for each member's `row_hash`.
    """
    max_weight = max(search.leaf_weight // 4, 1)
    weight = F.least(
        F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT), F.lit(max_weight)
    )
    members = unique_sets.select(
        "member",
        "row_hash",
        "signature",
        weight.cast("int").alias("weight"),
        F.explode(F.sequence(F.lit(1), F.lit(search.trees))).alias("node"),
        F.lit(None).cast("long").alias("group"),
        F.lit(None).cast("long").alias("degree"),
    )
    edges = unique_sets.select(
        F.col("member").alias("high"), F.col("member").alias("low")
    ).limit(0)
    for pass_num in range(1, search.passes + 1):
        for _ in range(search.levels_per_pass):
            members = _expand_child_nodes(members, search.children)
        members = members.drop("signature")
        # Raise the limit each pass: the longer a node stays unsplit, the less another pass helps.
        leaf_limit = search.leaf_weight * pass_num**2
        is_leaf = (F.col("outside") <= leaf_limit) | F.lit(pass_num == search.passes)
        nodes = _get_unresolved_nodes(members).withColumn("is_leaf", is_leaf)
        node_members = (work_dir / f"{pass_num}/members").store(
            lookup_join(members, nodes, ["node"])
        )
        candidates, _ = split_by_id_bitmap(texts, node_members, "row_hash")
        if pass_num == 1:  # Avoid rescanning the full corpus in later passes
            texts = candidates = (work_dir / "texts").store(candidates)
        links = _compare(_cells(node_members, search.leaf_weight), candidates, search)
        links = (work_dir / f"{pass_num}/links").store(links)
        new_edges = links.filter("member != least").select("member", "least")
        groups = connected_components(edges.union(new_edges).distinct()).toDF(
            "member", "group"
        )
        pending = node_members.filter("NOT is_leaf").select(
            "member", "row_hash", "weight", "node"
        )
        if pending.isEmpty():
            break
        edges = groups.filter("member != group").toDF("high", "low")
        degrees = links.groupBy("member").agg(F.sum("degree").alias("degree"))
        signatures, _ = split_by_id_bitmap(
            unique_sets.select("member", "signature"), pending, "member"
        )
        members = pending.join(signatures, "member")
        members = members.join(groups.join(degrees, "member"), "member", "left")
        members = (work_dir / f"{pass_num}/crowded").store(members)
    return groups


def _expand_child_nodes(members: DataFrame, branching_factor: float) -> DataFrame:
    """Descend one tree level, sampling permutations by node hash so all members use the same ones."""
    uniform_sample = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    branches = F.explode(
        F.sequence(F.lit(1), (uniform_sample + branching_factor).cast("int"))
    )
    branch_hash = F.xxhash64("node", "choice")
    minhash = F.get("signature", F.pmod(branch_hash, F.lit(NUM_MINHASHES)).cast("int"))
    expanded = members.withColumn("choice", branches)
    return expanded.withColumn("node", F.xxhash64(branch_hash, minhash)).drop("choice")


def _get_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes whose members are not yet known to be in a single group.

    `total` is the node's weight and `outside` is the weight not in its `main_group`. `anchor` is
    its minimum member id, and `hub` is the main group's member with the highest degree so far.
    """
    nodes = members.groupBy("node").agg(
        F.sum("weight").alias("total"),
        F.min("member").alias("anchor"),
        F.count("*").alias("size"),
    )
    hub = F.max(F.struct("degree", "member"))["member"].alias("hub")
    main_groups = (
        members.filter(F.isnotnull("group"))
        .groupBy("node", F.col("group").alias("main_group"))
        .agg(F.sum("weight").alias("inside"), hub)
        .groupBy("node")
        .agg(F.max(F.struct("inside", "main_group", "hub")).alias("main"))
    )
    outside_weight = (F.col("total") - F.zeroifnull("main.inside")).alias("outside")
    return (
        nodes.filter(F.col("size") > 1)
        .join(main_groups, "node", "left")
        .select(
            "node", "total", "anchor", "main.main_group", "main.hub", outside_weight
        )
        .filter(F.col("outside") > 0)
    )


def _cells(node_members: DataFrame, leaf_weight: int) -> DataFrame:
    """Partition node members into cells of bounded weight, listing each member's `nodes`.

    Each node is hash-partitioned into slices, and probe members are replicated to every slice. In a
    leaf, all members outside the main group are probes, so every unresolved pair is compared. In an
    oversized node, only the anchor and hub are probes. Nodes with the same anchor share cells, so
    the texts of a group found by many trees are fetched only once.
    """

    def make_cell(block_id: Column, slice_id: Column) -> Column:
        return F.struct(block_id.alias("block"), slice_id.alias("slice"))

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    is_leaf = F.col("is_leaf")
    member = F.col("member")
    n_slices = F.pow(2, F.ceil(F.log2(F.ceil(F.col("total") / leaf_weight))))
    n_blocks = F.when(is_leaf, F.ceil(F.col("outside") / leaf_weight)).otherwise(1)
    is_outside = F.coalesce(F.col("group") != F.col("main_group"), F.lit(True))
    is_probe = F.when(is_leaf, is_outside).otherwise(
        member.isin(F.col("anchor"), F.col("hub"))
    )
    member_block = F.pmod(F.hash(member, "anchor"), F.col("blocks"))
    member_slice = F.pmod(F.hash("anchor", member), F.col("slices"))
    base_cells = F.transform(
        index_range("blocks"), lambda block_id: make_cell(block_id, member_slice)
    )
    probe_cells = F.transform(
        index_range("slices"), lambda slice_id: make_cell(member_block, slice_id)
    )
    cells = F.when(is_probe, F.concat(base_cells, probe_cells)).otherwise(base_cells)
    return (
        node_members.withColumns(
            {"slices": n_slices.cast("int"), "blocks": n_blocks.cast("int")}
        )
        .select("anchor", "slices", F.inline(cells), "member", "row_hash", "node")
        .groupBy(*_CELL_KEYS, "member", "row_hash")
        .agg(F.collect_set("node").alias("nodes"))
    )


def _compare(cells: DataFrame, texts: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return each linked `member` per cell, with its `degree` and minimum reachable id (`least`)."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("member")
        shingle_sets = ShingleSets.of(
            cell["text"].combine_chunks(), search.shingle_words
        )
        roots = np.arange(len(cell))
        degrees = np.zeros(len(cell), np.int64)
        for members in _deduplicate_nodes(
            cell["nodes"].to_pylist(), shingle_sets.sizes()
        ):
            if np.ptp(roots[members]) > 0:
                adjacency = shingle_sets.similar(members, search.min_percent)
                degrees[members] += adjacency.sum(axis=1) - 1
                roots = _joined(
                    roots, *(members[indices] for indices in np.nonzero(adjacency))
                )
        ids = cell["member"]
        links = pa.table({"member": ids, "least": ids.take(roots), "degree": degrees})
        return links.filter(degrees > 0)

    cell_texts = cells.join(texts, "row_hash").repartition(
        get_task_count(texts.sparkSession), *_CELL_KEYS
    )
    return cell_texts.groupBy(*_CELL_KEYS).applyInArrow(
        compare_cell, "member long, least long, degree long"
    )


def _deduplicate_nodes(
    nodes_by_row: list[list[int]], sizes: np.ndarray
) -> list[np.ndarray]:
    """Return distinct per-node row index arrays, longest first, skipping rows with no shingles."""
    rows_by_node = defaultdict(list)
    for row in np.flatnonzero(sizes).tolist():
        for node in nodes_by_row[row]:
            rows_by_node[node].append(row)
    distinct = sorted(
        set(map(tuple, rows_by_node.values())), key=lambda rows: (-len(rows), rows)
    )
    return list(map(np.array, distinct))


def _joined(least: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the edges and return the minimum row index in each row's component.

    Edges must be given in both directions.
    """
    while (least[src] != least[dst]).any():
        np.minimum.at(least, least[src], least[dst])
        while (least[least] != least).any():
            least = least[least]
    return least
