"""Groups of near-duplicate texts, found by an LSH forest and confirmed on full shingle sets.

1. Each text becomes the set of its distinct word shingles. Texts with equal sets are one node.
2. Every tree of the forest orders the nodes by its own sequence of minimum hashes. Nodes that
   share the first ``SHALLOW`` values are neighbours in that order. Where many do, the region is
   crowded and the tree goes down to ``DEEP`` values; even there, a pair at the threshold shares
   a region in some tree with a chance of 0.9993, and closer pairs are surer.
3. Neighbours are joined into candidate groups, and each group's full sets are compared in
   blocks of bounded size until every pair is known to be linked, unlinked or already connected.
4. Confirmed links give the components.

No region is cut off and no pair is listed twice over: a region gives one link per member, and a
block returns one link per member of each component in it.

Words are lower-cased (A-Z) and separated by ASCII white space. A text with fewer words than a
shingle is one shingle; texts without words, and null texts, have none and are linked to nothing.
Rows that share an id count as one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.llm.components import connected_components
from temblor.llm.groups import map_groups
from temblor.llm.staging import staged
from temblor.llm.words import hash_words, mix, shingles, text_chunks

TREES, SHALLOW, DEEP = 24, 4, 6
CROWDED = 16
"""Nodes from which on a region of a tree is split by its deeper values."""
BLOCK_SHINGLES = 500_000
_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, (2, TREES * DEEP, 1), dtype=np.uint64)


def word_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, bounds in text_chunks(texts):
        found, at = shingles(hash_words(data, bounds), words)
        for a, b in zip(at, at[1:]):
            yield np.unique(found[a:b])


def tree_regions(found: np.ndarray) -> np.ndarray:
    """A set's region in every tree: TREES shallow keys, then TREES deep ones."""
    least = np.full(TREES * DEEP, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 4096):
        hashed = (found[None, i:i + 4096] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))
        np.minimum(least, hashed.min(axis=1), out=least)
    key = mix(np.arange(TREES, dtype=np.uint64) + np.uint64(1))
    keys = []
    for depth, values in enumerate(least.reshape(TREES, DEEP).T, 1):
        key = mix(key * np.uint64(3) + values)
        if depth in (SHALLOW, DEEP):
            keys.append(key)
    return np.concatenate(keys)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its set's size, a 128-bit hash of the set, and its regions in the trees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, regions = [], [], [], []
            for found in word_sets(batch.column("text"), words):
                sizes.append(len(found))
                first.append(mix(found).sum(dtype=np.uint64))
                second.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                regions.append(tree_regions(found) if len(found) else np.zeros(0, np.uint64))
            ends = np.cumsum([0, *map(len, regions)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *regions]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["id", "n_shingles", "set_a", "set_b", "regions"])

    return docs.mapInArrow(
        run, "id long, n_shingles long, set_a long, set_b long, regions array<long>")


def neighbours(nodes: DataFrame) -> DataFrame:
    """Links between nodes that share a region in some tree, one per member and region."""
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda i: F.struct(
        F.get("regions", i).alias("shallow"), F.get("regions", i + TREES).alias("deep")))
    entries = nodes.select("node", F.inline(trees))
    deep = entries.groupBy("shallow", "deep").agg(F.min("node").alias("head"),
                                                  F.count("*").alias("n"))
    deep = staged(deep, "regions")
    shallow = (deep.groupBy(F.col("shallow").alias("wide"))
               .agg(F.min("head").alias("top"), F.sum("n").alias("members"), F.count("*").alias("k"))
               .where((F.col("k") > 1) & (F.col("members") < CROWDED)))
    close = entries.join(deep.where("n > 1").select(F.col("deep").alias("region"), "head"),
                         F.col("deep") == F.col("region"))
    loose = deep.join(shallow, F.col("shallow") == F.col("wide"))
    return close.select(F.col("node").alias("a"), F.col("head").alias("b")).union(
        loose.select("head", "top"))


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray | None,
                    percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Components among full sets, as links of each member with the smallest id.

    One set after another, the most typical first, is compared with all others at once, until the
    sets not yet compared belong to one component. With ``sides``, only sets on different sides
    are compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    typical = np.add.reduceat(counts[codes], starts) / sizes
    label, left = np.arange(len(sets)), np.ones(len(sets), bool)
    marked = np.zeros(len(counts), np.int32)
    for i in np.argsort(-typical, kind="stable"):
        left[i] = False
        own = codes[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        if sides is not None:
            linked &= sides != sides[i]
        linked[i] = True
        together = np.unique(label[linked])
        if len(together) > 1:
            label[np.isin(label, together)] = together[0]
        rest = label[left]
        if not len(rest) or (rest == rest[0]).all():
            break
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return ids, least[label]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` of every document: the size of its shingle set and the
    smallest id that links of at least ``percent`` Jaccard similarity reach, its own included.

    ``id_col`` must hold whole numbers. Other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = staged(sketch(texts, words), "sketches")
    nodes = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
             .agg(F.min("id").alias("node"), F.first("n_shingles").alias("n"),
                  F.first("regions").alias("regions")))
    nodes = staged(nodes, "nodes")
    groups = connected_components(neighbours(nodes)).withColumnRenamed("component", "group")

    # Deal each candidate group into blocks; every two blocks of a group meet in one task.
    members = groups.join(nodes.select("node", "n"), "node")
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "group").select(
        "node", "group", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    members = staged(members, "members")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, "block").alias("i"), F.greatest(other, "block").alias("j")))
    # The texts are shuffled at every size, so that costs grow evenly with the corpus.
    dealt = texts.hint("merge").join(members, F.col("id") == F.col("node")).select(
        "id", "text", "group", "block", F.inline(pairs))

    def compare(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        ids, block, i, j = (rows.column(c).to_numpy() for c in ("id", "block", "i", "j"))
        sets = list(word_sets(rows.column("text"), words))
        a, b = confirmed_links(ids, sets, block if i[0] != j[0] else None, percent)
        return {"a": a[a != b], "b": b[a != b]}

    links = map_groups(dealt, ["group", "i", "j"], compare, "a long, b long")
    components = connected_components(links)
    named = (nodes.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "node")
             .join(components, "node", "left")
             .select("a", "b", F.coalesce("component", "node").alias("component")))
    return sketches.join(
        named, (F.col("n_shingles") > 0) & (F.col("set_a") == F.col("a"))
        & (F.col("set_b") == F.col("b")), "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
