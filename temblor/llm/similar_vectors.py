"""Near-duplicate vectors by cross-polytope hashing, confirmed by their exact cosine.

A table turns vectors by random signs and Hadamard transforms, three times over, and hashes them
to the nearest of the axes' ends; two turns make one bucket. Next to its own bucket each vector
also enters those it nearly fell into. With TABLES tables, a pair at cosine 0.9 in 64 dimensions
meets in some bucket with a chance of 0.999; closer pairs are surer.

Equal vectors are one node with a count. In a bucket, all pairs are compared by matrix products in
blocks of bounded size. A pair counts only in the first bucket that it shares, so links are counted
once without listing pairs.

Vectors that are null, empty or zero, or that hold null or non-finite components, link with
nothing. Vectors of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.llm.components import connected_components
from temblor.llm.groups import map_groups
from temblor.llm.staging import staged

TABLES, TURNS, PROBES, NEAREST = 5, 2, 4, 3
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        x = x.reshape(len(x), -1)
        step *= 2
    return x


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """The TABLES * PROBES buckets that each vector enters, as numbers unique over all tables."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random, codes = np.random.default_rng(size), []
    choices = np.array(list(product(range(min(NEAREST, size)), repeat=TURNS)))
    for table in range(TABLES):
        cost, code = 0, np.int64(table)
        for turn in range(TURNS):
            x = padded
            for _ in range(3):
                x = hadamard(x * random.choice([-1.0, 1.0], size)) / np.sqrt(size)
            near = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :NEAREST]
            ends = np.take_along_axis(x, near, 1)
            pick = choices[:, turn]
            cost = cost + (np.abs(ends[:, :1]) - np.abs(ends))[:, pick]
            code = code * (2 * size) + (2 * near + (ends > 0))[:, pick]
        cheapest = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        codes.append(np.take_along_axis(code, cheapest, 1))
    return np.concatenate(codes, axis=1)


def enter_buckets(nodes: DataFrame) -> DataFrame:
    """Add ``buckets`` to nodes with a ``vector``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                x = rows.column("vector").flatten().to_numpy().reshape(-1, length).astype(float)
                codes = bucket_codes(x / np.linalg.norm(x, axis=1, keepdims=True))
                ends = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))],
                    [*rows.schema.names, "buckets"])

    return nodes.mapInArrow(
        run, "node long, copies long, vector array<float>, length int, buckets array<long>")


def linked_pairs(rows: pa.RecordBatch, cosine: float) -> dict[str, np.ndarray]:
    """Links within one bucket block: per node, the copies it links to and is counted with here,
    and the smallest node that links in this block reach."""
    def matrix(name: str) -> np.ndarray:
        return rows.column(name).flatten().to_numpy().reshape(rows.num_rows, -1)

    def numbers(name: str) -> np.ndarray:
        return rows.column(name).to_numpy()

    x = matrix("vector").astype(float)
    x /= np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
    close = x @ x.T >= cosine
    np.fill_diagonal(close, False)
    if numbers("i")[0] != numbers("j")[0]:
        close &= numbers("block")[:, None] != numbers("block")[None, :]
    some = np.flatnonzero(close.any(axis=1))
    nodes, copies = numbers("node")[some], numbers("copies")[some]
    if not len(some):
        return {"node": nodes, "links": nodes, "reached": nodes}
    close = close[np.ix_(some, some)]
    # Pairs that also share an earlier bucket are counted there.
    earlier, code = np.unique(matrix("buckets")[some], return_inverse=True)
    enters = np.zeros((len(some), len(earlier)), np.float32)
    np.put_along_axis(enters, code.reshape(len(some), -1), 1, axis=1)
    enters = enters[:, (earlier < numbers("bucket")[0]) & (enters.sum(axis=0) > 1)]
    counted = close & (enters @ enters.T == 0)
    reached = nodes.copy()
    while True:
        least = np.minimum(reached, np.where(close, reached[None, :], reached[:, None]).min(axis=1))
        if (least == reached).all():
            return {"node": nodes, "links": counted @ copies, "reached": reached}
        reached = least


def similar_vector_groups(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                          cosine: float = 0.9) -> DataFrame:
    """``id, n_links, component_id`` per vector: how many others have at least this cosine with
    it, and the smallest id that links reach, its own included. Other columns are left out.

    ``id_col`` must hold unique whole numbers.
    """
    vectors = df.select(F.col(id_col).cast("long").alias("id"),
                        F.col(vector_col).cast("array<float>").alias("vector"))
    infinite = float("inf")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) \
        & F.exists("vector", lambda x: x != 0)
    nodes = (vectors.where(sound).groupBy("vector")
             .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
             .select("node", "copies", "vector", F.size("vector").alias("length")))
    nodes = staged(nodes, "vectors")
    entries = staged(enter_buckets(nodes), "buckets")
    entered = entries.select("length", F.explode("buckets").alias("bucket"))
    sizes = entered.groupBy("length", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select(F.col("length").alias("l"), F.col("bucket").alias("b"),
                         F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = entries.select("*", F.explode("buckets").alias("bucket")).join(
        sizes, (F.col("length") == F.col("l")) & (F.col("bucket") == F.col("b")))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, "block").alias("i"), F.greatest(other, "block").alias("j")))
    dealt = dealt.select("node", "copies", "vector", "buckets", "length", "bucket", "block",
                         F.inline(pairs))
    found = staged(map_groups(
        dealt, ["length", "bucket", "i", "j"], lambda rows: linked_pairs(rows, cosine),
        "node long, links long, reached long"), "pairs")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"),
                                                   F.col("reached").alias("b")))
    named = (nodes.select("node", "copies", F.col("vector").alias("same"))
             .join(links, "node", "left")
             .join(components, "node", "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "node").alias("component")))
    return vectors.join(named, F.col("vector") == F.col("same"), "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
