"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Rows are leaves in branches (languages), ordered by id. Runs of eight nodes are digested together until one node
of each branch is left; the branches' nodes, ordered by name, meet in the root the same way.

The tree is built in aligned blocks of three levels, so a task holds 512 nodes at most and levels above are
built from the blocks' nodes alone. Trees are persistent: a changed leaf makes a new version that copies the
nodes above it and shares all others. Blocks learn the siblings of their own node from the levels above,
so a version goes on there without another look at the rest of the tree.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.llm.batches import map_rows
from monsoon.session import new_run_dir

FANOUT, LEVELS = 8, 3
BLOCK_NODES = FANOUT**LEVELS

# Fields of a leaf, in the order in which they are digested.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """The lowercase hex SHA-256 of the parts, one after another."""
    return sha256("".join(parts).encode()).hexdigest()


class Node(NamedTuple):
    """An immutable node of a tree; versions share nodes."""

    digest: str
    children: tuple[Node, ...] = ()


def join_nodes(children: tuple[Node, ...]) -> Node:
    """The node above a run of nodes."""
    return Node(digest(*(child.digest for child in children)), children)


def build(leaves: list[str], levels: int | None) -> tuple[Node, int]:
    """The tree over the leaves and its height: ``levels``, or as many as it takes to reach one node."""
    nodes, height = [Node(leaf) for leaf in leaves], 0
    while height < levels if levels is not None else len(nodes) > 1:
        nodes = [join_nodes(tuple(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        height += 1
    return nodes[0], height


def replace_leaf(tree: Node, height: int, place: int, leaf: str) -> Node:
    """A version of the tree with another leaf: nodes above it are copied, all others are shared."""
    if height == 0:
        return Node(leaf)
    child, rest = divmod(place, FANOUT ** (height - 1))
    changed = replace_leaf(tree.children[child], height - 1, rest, leaf)
    return join_nodes((*tree.children[:child], changed, *tree.children[child + 1 :]))


def siblings(tree: Node, height: int, place: int) -> list[tuple[str, str]]:
    """What is digested before and after a leaf's own node, from the lowest level up."""
    steps = []
    for level in range(height - 1, -1, -1):
        child, place = divmod(place, FANOUT**level)
        steps.append(tuple("".join(n.digest for n in part) for part in (tree.children[:child], tree.children[child + 1 :])))
        tree = tree.children[child]
    return steps[::-1]


def leaf_digest(fields: dict[str, Column] | None = None) -> Column:
    """The digest of a row: each field as its length in UTF-8 bytes, a colon and its value, or ``-`` if it is null.

    ``fields`` replaces some of the row's own columns.
    """
    values = [(fields or {}).get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


class _Run:
    """Tables of one run, written once and read again, so that a lost executor costs one step."""

    def __init__(self, rows: DataFrame):
        self.spark, self.folder = rows.sparkSession, new_run_dir(rows.sparkSession, "manifest")

    def written(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")


def _placed(run: _Run, rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` in their branch, from 0, and the number of ``nodes`` in it.

    Rows are sorted across tasks, and only the number of rows that each task has of a branch is summed up, so the
    largest branch is as well spread as any.
    """
    ordered = rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
    ordered = run.written(ordered.withColumn("at", F.monotonically_increasing_id()), f"{name}-sorted")
    task = F.shiftrightunsigned("at", 33).alias("task")
    runs = ordered.groupBy("branch", task).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    branch = Window.partitionBy("branch")
    before = F.sum("rows").over(branch.orderBy("task")) - F.col("rows")
    runs = runs.select("branch", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(branch).alias("nodes"))
    return ordered.withColumn("task", task).join(runs, ["branch", "task"]).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("place"), "nodes"
    )


def _blocks(run: _Run, nodes: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Aligned blocks of ``nodes``: ``branch, block, nodes, members``, with the members' ``columns`` in order."""
    block = F.floor(F.col("place") / BLOCK_NODES).cast("long")
    members = F.sort_array(F.collect_list(F.struct("place", *columns)))
    grouped = nodes.groupBy("branch", block.alias("block")).agg(F.first("nodes").alias("nodes"), members.alias("members"))
    return run.written(grouped, name)


def _levels(nodes: int) -> int | None:
    """Levels that a block of a branch with so many nodes has: all of them, unless the branch ends in it."""
    return LEVELS if nodes > BLOCK_NODES else None


def _tops(blocks: DataFrame, column: str) -> DataFrame:
    """The topmost node of each block, as a node of the level above: ``branch, place, nodes, digest``."""

    def make():
        def apply(branches, places, counts, digests):
            tops = [build(own, _levels(n))[0].digest for own, n in zip(digests, counts)]
            above = [-(-n // BLOCK_NODES) for n in counts]
            return {"branch": branches, "place": places, "nodes": above, "digest": tops}

        return apply

    digests = F.col(f"members.{column}").alias("digests")
    return map_rows(blocks.select("branch", "block", "nodes", digests), make, "branch string, place long, nodes long, digest string")


def _tree(run: _Run, blocks: DataFrame, column: str, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all levels above ``blocks``, from the lowest up, and the last node of each branch."""
    above, tops = [], run.written(_tops(blocks, column), f"{name}-0")
    while not tops.where("nodes > 1").isEmpty():
        # Branches that already have one node stay as they are: their blocks have no level.
        above.append(_blocks(run, tops, ["digest"], f"{name}-blocks-{len(above) + 1}"))
        tops = run.written(_tops(above[-1], "digest"), f"{name}-{len(above)}")
    return above, tops.select("branch", "digest")


STEPS = "array<struct<before: string, after: string>>"


def _descend(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Siblings from each member of ``blocks`` up to the root: ``branch, block, steps``, for the level below."""

    def make():
        def apply(branches, counts, members, steps):
            out: dict[str, list] = {"branch": [], "block": [], "steps": []}
            for branch, n, own, above in zip(branches, counts, members, steps):
                tree, height = build([m["digest"] for m in own], _levels(n))
                for i, member in enumerate(own):
                    out["branch"].append(branch)
                    out["block"].append(member["place"])
                    out["steps"].append([{"before": b, "after": a} for b, a in siblings(tree, height, i)] + above)
            return out

        return apply

    rows = blocks.join(paths, ["branch", "block"]).select("branch", "nodes", "members", "steps")
    return map_rows(rows, make, f"branch string, block long, steps {STEPS}")


def _proofs(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """A row for each leaf with the digest of its siblings and the root that its received version leads to."""

    def make():
        def apply(counts, members, steps, subroots, roots):
            names = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
            out: dict[str, list] = {name: [] for name in names}
            for n, own, above, subroot, root in zip(counts, members, steps, subroots, roots):
                tree, height = build([m["leaf"] for m in own], _levels(n))
                higher = [s[side] for s in above for side in ("before", "after")]
                for i, m in enumerate(own):
                    changed = m["received"] is not None
                    node = (replace_leaf(tree, height, i, m["received"]) if changed else tree).digest
                    for step in above:
                        node = digest(step["before"], node, step["after"])
                    proof = digest(*(part for step in siblings(tree, height, i) for part in step), *higher)
                    for name, value in zip(names, (m["doc_id"], m["leaf"], subroot, root, proof, node, node == root)):
                        out[name].append(value)
            return out

        return apply

    schema = (
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
        "verified boolean"
    )
    rows = blocks.join(paths, ["branch", "block"])
    return map_rows(rows.select("nodes", "members", "steps", "subroot", "root"), make, schema)


def verify_received(docs: DataFrame, received_text: Column) -> DataFrame:
    """Check each row of ``docs``, whose text arrived as ``received_text``, against the manifest of ``docs``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row. ``leaf`` is the
    digest of the row as stored, ``subroot`` that of its language, ``root`` that of all rows. ``proof_sha256`` digests the
    row's siblings up to the root, and ``folded_root`` is what they and the received row lead to. Rows without a
    language are a branch of their own, the first one; a null id comes before all others, and rows that repeat an
    id are ordered by their digests. An empty table gives no rows, and other columns are ignored.
    """
    run = _Run(docs)
    changed = ~F.col("text").eqNullSafe(received_text)
    leaves = docs.select(
        # Names keep their order behind a letter, and rows without one come first.
        F.coalesce(F.concat(F.lit("b"), F.col("lang").cast("string")), F.lit("")).alias("branch"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest().alias("leaf"),
        F.when(changed, leaf_digest({"text": received_text})).alias("received"),
    )
    leaves = _placed(run, run.written(leaves, "leaves"), ["doc_id", "leaf", "received"], "leaves")
    blocks = _blocks(run, leaves, ["doc_id", "leaf", "received"], "leaf-blocks")
    levels, subroots = _tree(run, blocks, "leaf", "branches")

    # The branches' nodes are the leaves of the tree on top, in one branch of its own.
    crowns = subroots.select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest")
    crowns = run.written(_placed(run, crowns, ["name"], "crown"), "crown")
    crown_blocks = _blocks(run, crowns, ["digest"], "crown-blocks-0")
    crown_levels, root = _tree(run, crown_blocks, "digest", "crown")

    start = F.expr(f"cast(array() as {STEPS})")
    paths = root.select("branch", F.lit(0).cast("long").alias("block"), start.alias("steps"))
    for level in [*crown_levels[::-1], crown_blocks]:
        paths = _descend(level, paths)
    named = crowns.select("branch", "name", F.col("place").alias("block"), F.col("digest").alias("subroot"))
    tops = named.join(paths, ["branch", "block"]).join(root.withColumnRenamed("digest", "root"), "branch")
    tops = run.written(tops.select(F.col("name").alias("branch"), "steps", "subroot", "root"), "tops")
    paths = tops.select("branch", F.lit(0).cast("long").alias("block"), "steps")
    for level in levels[::-1]:
        paths = _descend(level, paths)
    return _proofs(blocks, paths.join(tops.drop("steps"), "branch"))
