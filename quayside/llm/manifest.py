"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are hashed into leaves. The leaves of each group, in order of their id, are joined three by
three until one digest is left, and the digests of the groups are joined likewise into the root.
Each tree is cut into blocks, subtrees of a fixed number of levels that start at multiples of their
width. A block is one row, whatever the size of its tree; the roots of blocks are the leaves of
the next blocks. Within a block the digests lie in van Emde Boas order: the upper half of the levels
first, then each subtree below it, split in the same way. Nodes near each other in the tree are
thus near each other in storage at every scale, and an address follows from level and place alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.numbering import number_rows

#: So many digests are hashed into one.
FAN = 3
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: str) -> Column:
    """The SHA-256 of a row: each value's length in bytes, a colon and the value, or `-` for null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def nodes_in(levels: int) -> int:
    """How many nodes a full subtree of so many levels has."""
    return (FAN ** levels - 1) // (FAN - 1)


def addresses(level: int, places: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes of a level (0: the root) lie in a subtree of so many levels."""
    if levels == 1:
        return np.zeros_like(places)
    upper = levels // 2
    if level < upper:
        return addresses(level, places, upper)
    subtree, place = np.divmod(places, FAN ** (level - upper))
    return nodes_in(upper) + subtree * nodes_in(levels - upper) + addresses(level - upper, place, levels - upper)


def widths(leaves: int, steps: int = 0) -> list[int]:
    """The number of nodes on each level, from the root down, over at least so many steps."""
    made = [leaves]
    while made[-1] > 1 or len(made) <= steps:
        made.append(-(-made[-1] // FAN))
    return made[::-1]


def build_block(leaves: list[str], steps: int = 0) -> np.ndarray:
    """All digests of a block in storage order; places without a node hold zeros."""
    sizes = widths(len(leaves), steps)
    nodes, row = np.full(nodes_in(len(sizes)), "0" * 64, "S64"), leaves
    for level in range(len(sizes) - 1, -1, -1):
        nodes[addresses(level, np.arange(len(row)), len(sizes))] = row
        row = [sha256("".join(row[i:i + FAN]).encode()).hexdigest() for i in range(0, len(row), FAN)]
    return nodes


def siblings(nodes: np.ndarray, leaves: int, steps: int = 0) -> tuple[list[str], list[str], np.ndarray]:
    """(before, after, path): the joined siblings on either side of every node, and each leaf's path.

    `path` holds, for each leaf, the entries of its nodes from the leaf up to just below the root.
    """
    sizes = widths(leaves, steps)
    before, after, path = [], [], np.empty((leaves, len(sizes) - 1), np.int64)
    for up, level in enumerate(range(len(sizes) - 1, 0, -1)):
        row = nodes[addresses(level, np.arange(sizes[level]), len(sizes))].astype(str).tolist()
        path[:, up] = len(before) + np.arange(leaves) // FAN ** up
        for i in range(len(row)):
            start = i - i % FAN
            before.append("".join(row[start:i]))
            after.append("".join(row[i + 1:start + FAN]))
    return before, after, path


def _blocks(nodes: DataFrame, steps: int) -> DataFrame:
    """Rows (tree, block, leaves, digest, nodes) from nodes (tree, position, digest)."""
    schema = T.StructType([nodes.schema["tree"],
                           *T.StructType.fromDDL("block bigint, leaves bigint, digest string, nodes binary").fields])
    arrow = to_arrow_schema(schema)

    def build(rows: pa.Table) -> pa.Table:
        rows, block = rows.sort_by("position"), rows.column("block")[0].as_py()
        made = build_block(rows.column("digest").to_pylist(), steps if block else 0)  # only a tree's sole block is lower
        values = (block, rows.num_rows, made[0].decode(), bytes.fromhex(made.tobytes().decode()))
        return pa.Table.from_arrays([rows.column("tree").slice(0, 1), *([v] for v in values)], schema=arrow)

    cut = nodes.select("tree", "position", "digest", _block_of("position", steps).alias("block"))
    return cut.groupBy("tree", "block").applyInArrow(build, schema)


def _levels(nodes: DataFrame, steps: int) -> list[DataFrame]:
    """The blocks over the nodes, then those over their roots, until each tree has one."""
    levels = []
    while True:
        levels.append(_blocks(nodes, steps).checkpoint())
        if levels[-1].where("block > 0").isEmpty():
            return levels
        nodes = levels[-1].select("tree", F.col("block").alias("position"), "digest")


def _with_proofs(members: DataFrame, blocks: DataFrame, steps: int) -> DataFrame:
    """The members (tree, position, ...) of blocks, each with the `subroot` of its block and its own `proof`."""
    schema = T.StructType([*members.schema.fields, *T.StructType.fromDDL(f"subroot string, proof {PROOF}").fields])
    arrow, names = to_arrow_schema(schema), members.columns

    def attach(rows: pa.Table, block: pa.Table) -> pa.Table:
        number, leaves, stored, subroot, above = (block.column(c)[0].as_py() for c in ("block", "leaves", "nodes", "subroot", "proof"))
        before, after, path = siblings(np.frombuffer(stored.hex().encode(), "S64"), leaves, steps if number else 0)
        path = np.hstack([path, np.tile(len(before) + np.arange(len(above)), (leaves, 1))])
        path = path[rows.column("position").to_numpy() % FAN ** steps]
        sides = [pa.array(own + [step[side] for step in above], pa.string()).take(pa.array(path.ravel()))
                 for own, side in ((before, "before"), (after, "after"))]
        proof = arrow.field("proof").type
        joined = pa.StructArray.from_arrays(sides, fields=list(proof.value_type))
        ends = pa.array(np.arange(len(path) + 1) * path.shape[1], pa.int32())
        return pa.Table.from_arrays([*rows.select(names).columns, pa.array([subroot] * len(path), pa.string()),
                                     pa.ListArray.from_arrays(ends, joined, type=proof)], schema=arrow)

    return members.groupBy("tree", _block_of("position", steps).alias("block_of")).cogroup(blocks.groupBy("tree", F.col("block").alias("block_of"))).applyInArrow(attach, schema)


def add_proofs(leaves: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf",
               steps: int = 7) -> DataFrame:
    """The rows with `subroot` (of their group), `root` (of all rows) and `proof` (see `fold`).

    Leaves are ordered by id within their group, and groups by name; nulls come first, and rows of
    equal id are ordered by their leaf. Repeated rows are leaves like any others. Input columns
    named like a result are replaced. A block joins up to 3^`steps` digests. An empty table gives an empty one.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    leaves = leaves.select(F.col(group_col).alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"),
                           F.struct(*kept).alias("row")).checkpoint()  # hashed once, though sorting reads its input twice
    leaves = number_rows(leaves, "tree", ("id", "digest")).drop("id")
    levels = _levels(leaves, steps)
    groups = number_rows(levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest", "block", "leaves", "nodes"), "tree", ("group",))
    tops = _levels(groups, steps)
    root = tops[-1].first()

    proven = tops[-1].withColumns({"subroot": F.lit(None).cast("string"), "proof": F.array().cast(PROOF)})
    for members in (*map(_as_members, reversed(tops[:-1])), groups):
        proven = _with_proofs(members, proven, steps)
    proven = proven.select(F.col("group").alias("tree"), "block", "leaves", "nodes", F.col("digest").alias("subroot"), "proof")
    for members in (*map(_as_members, reversed(levels[:-1])), leaves.select("tree", "position", "row")):
        proven = _with_proofs(members, proven, steps)
    return proven.select("row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "proof")


def _block_of(position: str, steps: int) -> Column:
    return F.floor(F.col(position) / FAN ** steps)


def _as_members(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("position", F.col("block"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: its siblings on each level, joined around it."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))
