"""Merkle manifest of a dataset: one hash tells whether any row has changed, and a short proof ties a row to it.

Every row is a leaf. The leaves of a group form a tree in the order of their key, and the roots of all groups form a
tree of their own. Two neighbours give their parent; a last one without a neighbour gives its parent alone.

Window functions hash ten levels at a time in blocks of 1024 nodes: on each level a lag or lead by a fixed offset finds
the sibling, and the first row below a parent hashes it. Block roots are the leaves of the next round, so neither a group
nor the whole tree ever lies in one task.

Null groups come first. Null keys come first within their group; rows that share a key follow the order of their
leaves, so repeated rows are leaves of their own and the result does not depend on how the table is stored. An empty
table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditspark.session import stored

LEVELS = 10


def digest(*parts: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts joined without a separator."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and itself; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Store the rows with ``place``, their position in the group from 0, and ``size``, the number of rows in the group.

    Rows are sorted by ranges, so a large group is spread over many tasks. Each range then starts where the
    earlier ranges of its group end.
    """
    line = F.monotonically_increasing_id()
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("line", line)
    sorted_rows = stored(sorted_rows, "manifest_rows").withColumn("range", F.shiftright("line", 33))
    runs = sorted_rows.groupBy(group, "range").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("range")) - F.col("n")
    runs = stored(runs.select(group, "range", (F.col("first") - before).alias("start"), F.sum("n").over(whole).alias("size")), "manifest_ranges")
    placed = sorted_rows.join(runs, [group, "range"]).withColumn("place", F.col("line") - F.col("start"))
    return placed.drop("line", "range", "start")


def hash_levels(nodes: DataFrame, group: str, largest: int) -> DataFrame:
    """Hash up to LEVELS levels above ``node`` within blocks of neighbours; ``largest`` is the size of the largest group.

    Adds ``top``, the node above the block's first row, and ``path``, the siblings (left or right, else empty) that
    lead from each row's node to it. A group stops as soon as one node is left.
    """
    place, size = F.col("place"), F.col("size")
    levels = min(LEVELS, max(largest - 1, 1).bit_length())
    nodes = nodes.withColumns({"block": F.shiftright("place", LEVELS), "top": F.col("node")})
    block = Window.partitionBy(group, "block").orderBy("place")
    for level in range(levels):
        step = 1 << level
        second = F.shiftright("place", level).bitwiseAND(F.lit(1)) == 1
        sibling = F.when(second, F.lag("top", step).over(block)).otherwise(F.lead("top", step).over(block))
        nodes = nodes.withColumn(f"sibling{level}", F.when(F.col("top").isNotNull() & (size > step), F.coalesce(sibling, F.lit(""))))
        parent = F.coalesce(digest("top", f"sibling{level}"), F.col("top"))
        nodes = nodes.withColumn("top", F.when(place % (2 * step) == 0, parent))
    above = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = []
    for level in range(levels):
        second = F.shiftright("place", level).bitwiseAND(F.lit(1)) == 1
        sibling = F.last(f"sibling{level}", ignorenulls=True).over(above)
        sides = F.struct(F.when(second, sibling).otherwise("").alias("left"), F.when(second, "").otherwise(sibling).alias("right"))
        steps.append(F.when(size > (1 << level), sides))
    return nodes.withColumn("path", F.filter(F.array(*steps), lambda s: s.isNotNull())).drop(*(f"sibling{k}" for k in range(levels)))


def grow(nodes: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Build the tree of every group over ``node``, ``place`` and ``size``.

    Returns the rows with ``path``, all siblings up to the root of their group, and the table of roots (group, root).
    """
    largest = nodes.agg(F.max("size")).first()[0] or 1
    rounds = [hash_levels(nodes, group, largest)]
    first_row = F.col("place") % (1 << LEVELS) == 0
    while True:
        tops = rounds[-1].where(first_row).select(group, F.col("block").alias("place"), F.ceil(F.col("size") / (1 << LEVELS)).alias("size"), F.col("top").alias("node"))
        tops = stored(tops, "manifest_nodes")
        largest = -(-largest // (1 << LEVELS))
        if largest == 1:
            break
        rounds.append(hash_levels(tops, group, largest))
    path = None
    for below in reversed(rounds):
        below = below.drop("top")
        if path is not None:
            upper = stored(path.select(F.col(group).alias("upper_group"), F.col("place").alias("upper_place"), F.col("path").alias("upper")), "manifest_paths")
            same = (F.col(group) == F.col("upper_group")) & (F.col("block") == F.col("upper_place"))
            below = below.join(upper, same).withColumn("path", F.concat("path", "upper")).drop("upper_group", "upper_place", "upper")
        path = below.drop("block")
    return path, tops.select(group, F.col("node").alias("root"))


def manifest(rows: DataFrame, leaf: str, group: str, key: str) -> DataFrame:
    """Add to every row ``subroot`` (of its group), ``root`` (of all groups) and ``path``, its proof.

    ``leaf`` holds the rows' hashes, see ``leaf_hash``; the other columns stay, but ``node``, ``place``, ``size``,
    ``top``, ``line``, ``range``, ``block`` and ``tree`` are names that the function needs for itself.
    """
    # A mark before the name keeps the order of names and tells an empty name from a null one, which comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = numbered(rows.withColumns({"tree": tree, "node": F.col(leaf)}), "tree", [key, leaf])
    leaves, subroots = grow(leaves, "tree")
    groups = numbered(subroots.select(F.lit(0).alias("all"), "tree", F.col("root").alias("node")), "all", ["tree"])
    groups, roots = grow(groups, "all")
    ends = stored(groups.join(roots, "all").select("tree", F.col("node").alias("subroot"), "root", F.col("path").alias("upper")), "manifest_roots")
    return leaves.join(ends, "tree").withColumn("path", F.concat("path", "upper")).drop("upper", "tree", "node", "place", "size")


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to along its proof. It differs from the manifest's root if the row has changed."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: digest(s["left"], node, s["right"]))


def siblings(path: Column | str = "path") -> Column:
    """The hashes of a proof as one text, from the leaf's sibling to the last."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
