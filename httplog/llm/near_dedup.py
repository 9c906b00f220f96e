"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles.  Sets are hashed to minwise tokens,
each of which two sets share with a probability equal to their Jaccard
similarity.  A tree branches all sets by one token after another until a node
is small; the members of small nodes are compared on their full sets.  Similar
pairs part ways in one tree with some probability, in all of the independent
trees hardly ever: at similarity 0.8, ten trees miss a pair that two tokens
separate with probability 4e-5.  Deeper levels part more pairs, so they only
find most links of a large node cheaply.  What they leave unconnected in it is
then compared with all of the node, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from httplog.llm import bloom, tables, words
from httplog.llm.components import components

TREES, LEVELS = 10, 12
# Levels that every tree has: one token alone would bring together all documents that quote one passage.
FIRST_LEVELS = 2
# Members of a node that are compared with each other.
NODE = 2000
_KEYS = words.mix(np.arange(1, 2 * TREES * LEVELS + 1, dtype=np.uint64)).reshape(2, -1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, hashed to 64 bits.  A text of
    fewer than ``size`` words is one shingle; one without words has none."""
    for _, h, first in words.hashed(texts):
        whole = h.copy()
        for k in range(1, size):
            whole = whole[:-1] * _STEP + h[k:] if len(whole) > 1 else whole[:0]
        whole = words.mix(whole)
        for begin, end in zip(first[:-1], first[1:], strict=True):
            if end - begin >= size:
                yield np.unique(whole[begin : end - size + 1])
            else:
                short = np.full(min(end - begin, 1), end - begin, np.uint64)
                for i in range(begin, end):
                    short = short * _STEP + h[i : i + 1]
                yield words.mix(short)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches, "text"):
            sets = list(shingle_sets(b.column("text"), size))
            counts = np.array([len(s) for s in sets], np.int64)
            filled = counts > 0
            tokens = np.zeros((len(sets), TREES * LEVELS), np.uint32)
            names = np.zeros((len(sets), 2), np.uint64)
            if filled.any():
                flat = np.concatenate(sets)
                begins = (np.cumsum(counts) - counts)[filled]
                for k in range(TREES * LEVELS):
                    least = np.minimum.reduceat((flat ^ _KEYS[0, k]) * (_KEYS[1, k] | np.uint64(1)), begins)
                    tokens[filled, k] = words.mix(least) >> np.uint64(32)
                names[filled, 0] = np.add.reduceat(words.mix(flat), begins)
                names[filled, 1] = np.add.reduceat(words.mix(flat ^ _STEP), begins)
            held = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * TREES * LEVELS), pa.array(tokens.view(np.int32).ravel()))
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "n_shingles": pa.array(counts), "set_a": pa.array(names[:, 0].view(np.int64)),
                                              "set_b": pa.array(names[:, 1].view(np.int64)), "tokens": held})

    return sketch


def _node(tree: Column, levels: int) -> Column:
    """Name of the node that a set's first ``levels`` tokens lead to in a tree."""
    return F.xxhash64(tree, F.lit(levels), *(F.get("tokens", tree + TREES * i) for i in range(levels)))


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(``node``, ``rep``, ``set_a``) for all nodes of two to :data:`NODE` members,
    and for the larger ones of the first levels, if there are any.

    Larger nodes branch on.  As one set may be similar to many that aren't
    similar to each other, they are also dealt into parts of that size, each
    with the set of which there are most copies.  A node with the same members
    as another is left out: it could only find the same links.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    paths = sets.select("rep", "set_a", "copies", "tokens", trees).select("rep", "set_a", "copies", "tree", _node(F.col("tree"), FIRST_LEVELS).alias("node"))
    found, crowds = [], None
    keep = lambda rows: found.append(tables.written(rows.select("node", "rep", "set_a"), "dedup_members"))
    for level in range(FIRST_LEVELS, LEVELS + 1):
        member = F.struct("copies", (-F.col("rep")).alias("rep"), "set_a")
        sizes = tables.stored(paths.groupBy("node").agg(
            F.count("rep").alias("size"), F.sum(F.xxhash64("rep", "set_a").cast("decimal(38,0)")).alias("members"), F.max(member).alias("lead")
        ).where("size > 1"), "dedup_nodes")
        small = sizes.where(F.col("size") <= NODE).groupBy("size", "members").agg(F.min("node").alias("node")).select("node")
        keep(paths.join(small, "node"))
        large = sizes.where(F.col("size") > NODE)
        if large.isEmpty():
            break
        crowd = tables.stored(paths.join(large, "node"), "dedup_large_nodes")
        crowds = crowds or crowd.select("node", "rep", "set_a")
        parts = F.ceil(F.col("size") / (NODE // 2)).cast("int")
        part = lambda number: F.xxhash64("node", F.lit("part"), number)
        dealt = crowd.select(part(F.pmod(F.xxhash64("rep", "tree"), parts).cast("int")).alias("node"), "rep", "set_a")
        leads = large.select("node", "lead", F.explode(F.sequence(F.lit(0), parts - 1)).alias("number"))
        leads = leads.select(part(F.col("number")).alias("node"), (-F.col("lead.rep")).alias("rep"), F.col("lead.set_a").alias("set_a"))
        keep(dealt.unionByName(leads).distinct())
        if level < LEVELS:
            paths = crowd.select("rep", "set_a", "copies", "tree").join(sets.select("rep", "set_a", "tokens"), ["rep", "set_a"])
            paths = paths.select("rep", "set_a", "copies", "tree", _node(F.col("tree"), level + 1).alias("node"))
    return sets.sparkSession.read.schema("node long, rep long, set_a long").parquet(*found), crowds


def _unsettled(crowds: DataFrame, least: DataFrame) -> DataFrame:
    """Nodes in which all members of large nodes meet that ``least`` doesn't connect yet.

    The largest component of a large node needs no comparison within itself.
    All others are dealt into blocks, and each of these meets every block of the
    node, so the work follows the number of members that are still apart.
    """
    labelled = crowds.join(least.select(F.col("a").alias("rep"), "b"), "rep", "left").withColumn("component", F.coalesce("b", "rep")).drop("b")
    sizes = labelled.groupBy("node", "component").agg(F.count("rep").alias("size"))
    nodes = sizes.groupBy("node").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("total")).where("total > main.size")
    blocks = lambda size: F.ceil(size / (NODE // 2)).cast("int")
    nodes = nodes.select("node", F.col("main.component").alias("main"), blocks(F.col("total") - F.col("main.size")).alias("apart"), blocks(F.col("main.size")).alias("together"))
    settled, dealt = F.col("component") == F.col("main"), F.xxhash64("rep", "node")
    block = F.when(settled, F.col("apart") + F.pmod(dealt, F.col("together"))).otherwise(F.pmod(dealt, F.col("apart"))).cast("int")
    others = F.sequence(F.lit(0), F.col("apart") + F.when(settled, 0).otherwise(F.col("together")) - 1)
    met = labelled.join(nodes, "node").withColumn("block", block).withColumn("other", F.explode(others)).where("block <> other")
    return met.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "rep", "set_a")


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Members of a node that reach a smaller id over links between full sets, and that id."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    column, owner = number[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (begin, begin + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[i:j], column[i:j] - begin] = 1
        common += has @ has.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    least, before = ids, None
    while before is None or (least != before).any():
        before = least
        least = np.where(similar, before[None, :], np.iinfo(np.int64).max).min(1)
    moved = least < ids
    return ids[moved], least[moved]


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by node; a node may span batches."""
        node, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            a, b = _linked(np.array(ids), sets, percent) if len(ids) > 1 else ([], [])
            return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        for batch in batches:
            for at, doc_id, held in zip(batch.column("node").to_pylist(), batch.column("rep").to_pylist(), batch.column("shingles"), strict=True):
                if at != node:
                    yield links()
                    node, ids, sets = at, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(held.as_buffer(), np.uint64))
        yield links()

    return compare


def groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for each row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``shingle``-word shingles have at
    least ``percent`` hundredths of their union in common.  ``component_id`` is the
    smallest doc_id that links lead to, and only the document of that id is
    kept.  A text that is null or has no words links to nothing.  Rows with the
    same doc_id count as one document.  A null doc_id names no group: such a
    row gets the group of its text, or null, and is not kept.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    sketched = tables.stored(rows.mapInArrow(_sketches(shingle), "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>"), "shingle_sketches")
    name = ["set_a", "set_b"]
    sets = sketched.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens")).where("rep is not null")
    sets = tables.stored(sets, "shingle_sets")
    members, crowds = _nodes(sets)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches, "text"):
            sets = list(shingle_sets(b.column("text"), shingle))
            names = [int(words.mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_pydict({"rep": b.column("doc_id"), "set_a": pa.array(names, pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    def links(members: DataFrame) -> DataFrame:
        # Only documents in some node need their full sets again.
        needed = members.select(F.col("rep").alias("doc_id")).distinct()
        texts = bloom.possible(rows, "doc_id", bloom.build(needed, "doc_id")).where("_possible").select("doc_id", "text").join(needed, "doc_id", "left_semi")
        held = texts.mapInArrow(full, "rep long, set_a long, shingles binary")
        placed = members.join(held, ["rep", "set_a"]).select("node", "rep", "shingles").repartition("node").sortWithinPartitions("node")
        return placed.mapInArrow(_compare(percent), "a long, b long")

    least = components(links(members))
    if crowds is not None:
        apart = tables.stored(_unsettled(crowds, least), "dedup_blocks")
        if not apart.isEmpty():
            least = components(links(apart).unionByName(least.select("a", "b")))
    found = sketched.select("doc_id", "n_shingles", *name).join(sets.select(*name, "rep"), name, "left")
    found = found.join(least.select(F.col("a").alias("rep"), F.col("b").alias("least")), "rep", "left")
    component = F.coalesce("least", "rep", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def deduplicate(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that :func:`groups` doesn't keep; rows with a null id stay."""
    surplus = tables.stored(groups(docs, **options).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct(), "near_duplicates")
    return docs.join(surplus, "doc_id", "left_anti")
