"""A hash tree over a dataset, so that anyone holding its root can check single documents.

Every document is a leaf. Per language the leaves are ordered by id and joined eight at a
time until one hash, the subroot, remains; the subroots, ordered by language, are joined in
the same way into the root. With its siblings, one document leads to the root again.

The tree is cut into superblocks of 512 leaves. A first pass reduces each superblock to one
node, and so on upwards. Then each superblock meets the few nodes outside it that its
documents need, in one cogroup that rebuilds the levels inside, joins the proofs and folds them.
No task holds more than one superblock, whatever the size of a language.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gardien.functions.ids import global_positions
from gardien.functions.plan import broadcast_bounded

FAN_OUT = 8
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
HEX = 64

_NODE = "tree long, place long, size long, digest string"
_PATH = "before array<string>, after array<string>, subroot string, root string"


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(text: Column) -> Column:
    """Digest of a document with the columns ``doc_id``, ``source``, ``lang`` and ``n_chars`` and this text."""
    return F.sha2(F.concat(*(_field(F.col(name)) for name in ("doc_id", "source", "lang", "n_chars")), _field(text)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: str, size: int) -> list[str]:
    """The levels of a superblock from its lowest up, each as the digests of its nodes in a row.

    ``size`` is the number of nodes that the whole tree has on the lowest level: a small tree ends below the
    superblock's last level.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        levels.append("".join(_digest(levels[-1][i:i + FAN_OUT * HEX]) for i in range(0, len(levels[-1]), FAN_OUT * HEX)))
        size = -(-size // FAN_OUT)
    return levels


def _siblings(levels: list[str], place: int) -> tuple[list[str], list[str]]:
    """For each level below the top, the digests before and after a node's ancestor within its run."""
    before, after = [], []
    for level in levels[:-1]:
        start, at = place // FAN_OUT * FAN_OUT * HEX, place * HEX
        before.append(level[start:at])
        after.append(level[at + HEX:start + FAN_OUT * HEX])
        place //= FAN_OUT
    return before, after


def fold(digest: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf leads to with the siblings of its proof."""
    for left, right in zip(before, after, strict=True):
        digest = _digest(left + digest + right)
    return digest


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes on every level between superblocks, from the given ones to the tops of their trees."""

    def top(nodes: pd.DataFrame) -> pd.DataFrame:
        first = nodes.loc[nodes["place"].idxmin()]
        digest = _levels("".join(nodes.sort_values("place")["digest"]), first["size"])[-1]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // BLOCK], "size": [-(-first["size"] // BLOCK)], "digest": [digest]})

    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        lower = levels[-1].select("tree", "place", "size", "digest")
        levels.append(lower.groupBy("tree", _block().alias("block")).applyInPandas(top, _NODE).checkpoint(eager=True))
        if largest <= BLOCK:
            return levels
        largest = -(-largest // BLOCK)


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Hand proofs down through the levels: those of the nodes above ``levels`` become those of the lowest level."""

    def inner(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("place"), outer.iloc[0]
        inside = _levels("".join(nodes["digest"]), nodes["size"].iloc[0])
        proofs = [_siblings(inside, place) for place in range(len(nodes))]
        return pd.DataFrame({
            "tree": nodes["tree"], "place": nodes["place"], "digest": nodes["digest"],
            "before": [before + list(above["before"]) for before, _ in proofs],
            "after": [after + list(above["after"]) for _, after in proofs],
            "subroot": above["subroot"], "root": above["root"],
        })

    for nodes in reversed(levels):
        paths = nodes.groupBy("tree", _block().alias("block")).cogroup(paths.groupBy("tree", "place")).applyInPandas(
            inner, f"tree long, place long, digest string, {_PATH}",
        )
    return paths


def prove_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Build the hash tree over ``docs`` and check a received text of every document against it.

    ``received`` names the column that holds the text as somebody else has it; by default it is the
    document's own. Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` and ``root`` of the
    original, ``siblings`` (the digests its proof needs, from the leaf upwards, left to right) and
    ``folded_root``, to which the received text leads with these siblings; it equals ``root``
    only if the text is the original.

    NULL values have a mark of their own, so they differ from empty ones; NULL languages form one tree, ahead of
    the others. Rows without id come first in their tree and rows of equal id are ordered by
    their leaf, so repeated rows are leaves of their own. Other columns are ignored, and an
    empty table gives an empty result.
    """
    leaf, copy = leaf_digest(F.col("text")), leaf_digest(F.col(received))
    hashed = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), leaf.alias("digest"),
        F.when(~F.col(received).eqNullSafe(F.col("text")), copy).alias("copy"),
    )
    # Written out before it is ordered, so that texts are read and hashed once.
    ordered = global_positions(hashed.select(F.struct("lang", "doc_id", "digest").alias("key"), "copy").checkpoint(eager=True), "key")
    by_lang = ordered.groupBy("key.lang").agg(F.min("_pos").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = global_positions(by_lang, "lang").withColumnRenamed("_pos", "tree").withColumnRenamed("lang", "of").checkpoint(eager=True)
    leaves = ordered.join(broadcast_bounded(trees), F.col("key.lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("_pos") - F.col("first")).alias("place"), "size", F.col("key.doc_id").cast("string").alias("doc_id"), "key.digest", "copy",
    )
    blocks = _climb(leaves)
    subroots = blocks[-1].select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees.count()).cast("long").alias("size"), "digest",
    )
    tops = _climb(subroots)
    none = F.array().cast("array<string>")
    root = tops[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    proved = _descend(tops[:-1], root).select(
        (F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root",
    )

    def finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("place"), outer.iloc[0]
        inside = _levels("".join(nodes["digest"]), nodes["size"].iloc[0])
        siblings, folded = [], []
        for place, (leaf, copy) in enumerate(zip(nodes["digest"], nodes["copy"], strict=True)):
            before, after = _siblings(inside, place)
            before, after = before + list(above["before"]), after + list(above["after"])
            siblings.append("".join(left + right for left, right in zip(before, after, strict=True)))
            folded.append(fold(copy or leaf, before, after))
        return pd.DataFrame({
            "doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": above["subroot"], "root": above["root"],
            "siblings": siblings, "folded_root": folded,
        })

    outer = _descend(blocks[1:-1], proved).checkpoint(eager=True)
    return leaves.groupBy("tree", _block().alias("block")).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        finish, "doc_id string, leaf string, subroot string, root string, siblings string, folded_root string",
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def proof_digests(docs: DataFrame, received: str = "text") -> DataFrame:
    """Whether each document's received text belongs to the dataset, with a digest of its proof."""
    return prove_documents(docs, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
