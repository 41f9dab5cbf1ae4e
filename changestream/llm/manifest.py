"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf.  The leaves of a source form a tree in which three nodes share
a parent; the roots of the sources form one more tree above them.  Whoever keeps
the one root can later tell whether a row still is what it was.

Trees are stored in blocks: subtrees of ``BLOCK_HEIGHT`` levels, whose roots are
the leaves of the blocks above.  Within a block, nodes lie in van Emde Boas order:
the tree is split at half its height, the upper part comes first, then every lower
part, each laid out likewise.  A path from leaf to root so touches few stretches of
memory, whatever their size.  The position of a node is computed, not stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import numbered, saved

WIDTH = 3
BLOCK_HEIGHT = 5
BLOCK_LEAVES = WIDTH**BLOCK_HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def tree_size(height: int) -> int:
    """The number of nodes of a full tree."""
    return (WIDTH ** (height + 1) - 1) // (WIDTH - 1)


def address(height: int, depth: int, index: int) -> int:
    """The position of a node in the van Emde Boas layout of a full tree."""
    position = 0
    while height:
        upper = (height + 1) // 2  # levels of the upper part
        if depth < upper:
            height = upper - 1
            continue
        depth, height = depth - upper, height - upper
        part, index = divmod(index, WIDTH**depth)
        position += tree_size(upper - 1) + part * tree_size(height)
    return position


@lru_cache(maxsize=None)
def addresses(height: int) -> list[list[int]]:
    """The positions of all nodes, by depth and index."""
    return [[address(height, depth, i) for i in range(WIDTH**depth)] for depth in range(height + 1)]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def build_block(leaves: list[str], height: int) -> bytes:
    """The nodes above ``leaves`` and the leaves themselves; missing nodes of an
    incomplete tree are zero."""
    nodes = bytearray(32 * tree_size(height))
    for row in reversed(addresses(height)):
        for place, node in zip(row, leaves):
            nodes[32 * place : 32 * place + 32] = bytes.fromhex(node)
        leaves = [digest(*leaves[i : i + WIDTH]) for i in range(0, len(leaves), WIDTH)]
    return bytes(nodes)


def siblings(nodes: str, height: int, n_leaves: int, index: int) -> list[tuple[str, str]]:
    """For each level from a leaf up, the siblings left and right of its path.
    ``nodes`` is a block in hexadecimal digits."""
    path = []
    for row in reversed(addresses(height)[1:]):
        first = index - index % WIDTH
        run = [nodes[64 * a : 64 * a + 64] for a in row[first : min(first + WIDTH, n_leaves)]]
        path.append(("".join(run[: index - first]), "".join(run[index - first + 1 :])))
        index, n_leaves = index // WIDTH, -(-n_leaves // WIDTH)
    return path


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for left, right in path:
        leaf = digest(left, leaf, right)
    return leaf


def _height(members: int) -> int:
    """The height of a tree's blocks on a level that has ``members`` nodes."""
    height = 0
    while height < BLOCK_HEIGHT and WIDTH**height < members:
        height += 1
    return height


def leaf_digest(columns=COLUMNS) -> Column:
    """A row's digest: that of its fields, each written as its length in bytes, a
    colon and the value; a null is a hyphen."""

    def written(name):
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[written(c) for c in columns]), 256)


BLOCKS = "tree long, members long, block long, root string, nodes binary"
PATHS = "tree long, place long, path string, subroot string, root string"


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots, blocks = [], []
        for members, leaves in zip(batch.column("members").to_pylist(), batch.column("leaves").to_pylist(), strict=True):
            blocks.append(build_block([x["digest"] for x in leaves], _height(members)))
            roots.append(blocks[-1][:32].hex())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("tree", "members", "block")), pa.array(roots), pa.array(blocks, pa.binary())],
            ["tree", "members", "block", "root", "nodes"],
        )


def _levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The blocks over ``leaves`` (tree, members, place, digest), lowest level
    first.  ``most`` is the size of the largest tree."""
    levels = []
    while True:
        grouped = leaves.groupBy("tree", "members", F.expr(f"place div {BLOCK_LEAVES}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("leaves")
        )
        levels.append(saved(grouped.mapInArrow(_build, BLOCKS), "manifest_blocks"))
        if most <= BLOCK_LEAVES:
            return levels
        most = -(-most // BLOCK_LEAVES)
        leaves = levels[-1].where(F.col("members") > BLOCK_LEAVES).select(
            "tree", F.ceil(F.col("members") / BLOCK_LEAVES).alias("members"), F.col("block").alias("place"), F.col("root").alias("digest")
        )


@dataclass(frozen=True)
class Manifest:
    """``leaves``: doc_id, tree, place, members, digest.  ``levels`` and ``top``: the
    blocks of the sources' trees and of the tree above them, lowest level first.
    ``sources``: source, tree, subroot and its place in the tree above."""

    leaves: DataFrame
    levels: list[DataFrame]
    sources: DataFrame
    top: list[DataFrame]


def build_manifest(docs: DataFrame, columns=COLUMNS) -> Manifest:
    """The manifest of ``docs``: one tree for each source, ascending by doc_id, and
    one over the sources, ascending with null first.

    Every row is a leaf, also those without an id (first) and repeated ones (ordered
    by digest).  A source of any size is spread over many blocks and tasks."""
    rows = numbered(docs.select("doc_id", "source", leaf_digest(columns).alias("digest")), ["source", "doc_id", "digest"])
    sources = saved(rows.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("members")), "manifest_sources")
    leaves = saved(
        rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "tree", "members", (F.col("place") - F.col("tree")).alias("place"), "digest"),
        "manifest_leaves",
    )
    levels = _levels(leaves, sources.agg(F.max("members")).first()[0] or 0)
    tops = levels[0].where(F.col("members") <= BLOCK_LEAVES)
    for level in levels[1:]:
        tops = tops.union(level.where(F.col("members") <= BLOCK_LEAVES))
    placed = saved(numbered(tops.select("tree", F.col("root").alias("subroot")), ["tree"]), "manifest_subroots")
    n_sources = placed.count()
    above = placed.select(F.lit(0).cast("long").alias("tree"), F.lit(n_sources).cast("long").alias("members"), "place", F.col("subroot").alias("digest"))
    return Manifest(leaves, levels, sources.select("source", "tree").join(placed, "tree"), _levels(above, n_sources))


def _text(path: list[tuple[str, str]]) -> str:
    return "".join(f"{left}.{right}," for left, right in path)


def _path(text: str) -> list[tuple[str, str]]:
    return [tuple(step.split(".")) for step in text.split(",")[:-1]]


def _paths_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path from every leaf of a block to the root of all."""
    for batch in batches:
        for row in batch.to_pylist():
            first = row["block"] * BLOCK_LEAVES
            count = min(BLOCK_LEAVES, row["members"] - first)
            nodes, height = row["nodes"].hex(), _height(row["members"])
            paths = [_text(siblings(nodes, height, count, i)) + row["path"] for i in range(count)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["tree"]] * count, pa.int64()), pa.array(range(first, first + count), pa.int64()), pa.array(paths),
                    pa.array([row["subroot"]] * count, pa.string()), pa.array([row["root"]] * count, pa.string()),
                ],
                ["tree", "place", "path", "subroot", "root"],
            )


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with the path from each block's root to the root of all.
    ``tops`` (tree, path, subroot, root) holds the paths of the trees' roots."""
    paths = None
    for level in reversed(levels):
        blocks = level.drop("root")
        found = blocks.where(F.col("members") <= BLOCK_LEAVES).join(tops, "tree")
        if paths is not None:
            inner = blocks.where(F.col("members") > BLOCK_LEAVES).join(paths.withColumnRenamed("place", "block"), ["tree", "block"])
            found = found.unionByName(inner)
        if level is levels[0]:
            return found
        paths = saved(found.mapInArrow(_paths_below, PATHS), "manifest_paths")


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds every presented row; the block before it may have come in an earlier batch."""
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["nodes"] is not None:
                block, nodes, height = row, row["nodes"].hex(), _height(row["members"])
                first = row["block"] * BLOCK_LEAVES
                count = min(BLOCK_LEAVES, row["members"] - first)
                above, folded = _path(row["path"]), {}
                proof = "".join(map("".join, above))
                continue
            path = siblings(nodes, height, count, row["place"] - first)
            top = fold(row["presented"], path)
            if top not in folded:
                folded[top] = fold(top, above)
            found.append((row["doc_id"], row["digest"], block["subroot"], block["root"], digest(*map("".join, path), proof), folded[top]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)] or [pa.array([])] * 6, names).cast(_RESULT)


_RESULT = pa.schema([("doc_id", pa.int64()), *((n, pa.string()) for n in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))])


def verify(manifest: Manifest, presented: DataFrame, columns=COLUMNS) -> DataFrame:
    """Checks rows against the manifest, by the id they carry.

    For each row: doc_id, the recorded ``leaf``, ``subroot`` and ``root``, the digest
    of the siblings on the way up, ``folded_root``, which the row as presented gives
    with these siblings, and ``verified``, whether that is the root.  A row whose
    doc_id is null or not in the manifest is left out; where the manifest holds an id
    several times, the first of them counts."""
    known = manifest.leaves.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("tree", "place", "digest")).alias("l"))
    rows = presented.select("doc_id", leaf_digest(columns).alias("presented")).join(known.select("doc_id", "l.*"), "doc_id")
    top = _with_paths(manifest.top, manifest.top[-1].select("tree", F.lit("").alias("path"), F.lit("").alias("subroot"), "root"))
    source_paths = top.mapInArrow(_paths_below, PATHS).drop("tree", "subroot")
    tops = saved(source_paths.join(manifest.sources, "place").select("tree", "path", "subroot", "root"), "manifest_tops")
    # each block travels ahead of the rows that it holds
    both = _with_paths(manifest.levels, tops).unionByName(
        rows.withColumn("block", F.expr(f"place div {BLOCK_LEAVES}")), allowMissingColumns=True
    )
    ordered = both.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("nodes").isNull())
    found = ordered.mapInArrow(_verify, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
