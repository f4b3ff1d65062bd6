"""A manifest of a dataset as a Merkle tree, with a proof for every row.

The rows of a group (a source, say) are the leaves of a tree in which every three neighbours are
hashed into their parent; the groups' roots are the leaves of one more tree, whose root stands for
the whole dataset. A row is proven by the digests beside its way to that root.

The proofs come from pointer jumping. Every node knows an ancestor and the siblings on the way
there, at first those of its own run. Joining the nodes with themselves doubles the distance and
joins the siblings together, so after as many joins as the depth has binary digits every leaf has
reached the root.

Digests are SHA-256, written in lower-case hexadecimal; a parent hashes its children's digests as
text. Within the tables they are binary, which takes half the room.

An empty table has no leaves and no root. Null groups are a group of their own, before the others.
Rows with equal keys are ordered by their digests; rows that are equal in both get proofs of their
own. Null keys come first. Other columns pass unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temblor.llm.staging import broadcast_if_small, staged

WIDTH = 3
MOST_BROADCAST = 20_000
"""Nodes that may be broadcast at once, each with at most a few dozen digests of 32 bytes."""
_STEPS = "array<struct<left: binary, right: binary>>"
_NODE = "struct<tree: string, height: int, pos: bigint>"
_TOP = "top"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values, each written with its length so that no two rows look alike."""
    parts = []
    for value in values:
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return digest(F.concat(*parts))


def _text(binary: Column) -> Column:
    return F.lower(F.hex(binary))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by the siblings of a proof, both as ``prove`` gives them."""
    return F.aggregate(proof, leaf, lambda below, step: digest(
        F.concat(_text(step["left"]), below, _text(step["right"]))))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, level by level and from left to right."""
    return digest(F.array_join(F.transform(
        proof, lambda step: F.concat(_text(step["left"]), _text(step["right"]))), ""))


def _node(tree: Column, height: int, pos: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(height).alias("height"),
                    pos.cast("bigint").alias("pos"))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place ``pos`` within its ``tree`` and the tree's number of rows ``n``.

    The rows are sorted over all tasks. A task numbers its own part, and only the sizes of the
    parts are added up, so no tree has to fit into one task.
    """
    by = ["tree", *order]
    rows = staged(rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
        "merkle-order")
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"),
                                              F.count(F.lit(1)).alias("_size"))
    tree = Window.partitionBy("tree")
    before = F.sum("_size").over(tree.orderBy("_part")) - F.col("_size")
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"),
                         F.sum("_size").over(tree).alias("n"))
    return rows.join(broadcast_if_small(parts, MOST_BROADCAST), ["tree", "_part"]).withColumn(
        "pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _steps(level: DataFrame, height: int, top: bool) -> tuple[DataFrame, DataFrame | None]:
    """One level of the trees: its nodes' pointers to their parents, and the level above.

    ``level`` has ``tree, pos, n, digest, row``. The last node of a tree points to the tree's place
    among the leaves of the top tree; that of the top tree is the root and points nowhere.
    """
    me = F.struct(F.col("row").alias("tree"), F.lit(-1).alias("height"),
                  F.lit(0).cast("bigint").alias("pos")) if top and height == 0 \
        else _node(F.col("tree"), height, F.col("pos"))
    nowhere = F.lit(None).cast(_NODE) if top else _node(F.col("tree"), -1, F.lit(0))
    kid = F.struct("pos", "digest", me.alias("node"), "row")
    runs = level.groupBy("tree", "n", F.floor(F.col("pos") / WIDTH).alias("up")).agg(
        F.collect_list(kid).alias("kids"))
    runs = staged(runs.withColumn("kids", F.array_sort(
        "kids", lambda a, b: (a["pos"] - b["pos"]).cast("int"))), "merkle-level")
    beside = F.transform("kids", lambda kid: kid["digest"])
    kids = runs.select("tree", "n", "up", beside.alias("_all"), F.posexplode("kids"))

    def joined(digests: Column) -> Column:
        return F.aggregate(digests, F.lit(b""), lambda a, b: F.concat(a, b))

    siblings = F.struct(joined(F.slice("_all", F.lit(1), F.col("pos"))).alias("left"),
                        joined(F.slice("_all", F.col("pos") + 2, F.lit(WIDTH))).alias("right"))
    alone = F.col("n") == 1
    pointers = kids.select(
        F.col("col.node").alias("node"), F.col("col.row").alias("row"),
        F.col("col.digest").alias("digest"),
        F.when(alone, nowhere).otherwise(_node(F.col("tree"), height + 1, F.col("up"))).alias("up"),
        F.when(alone, F.array().cast(_STEPS)).otherwise(F.array(siblings)).alias("proof"))
    above = runs.where(~alone).select(
        "tree", F.col("up").alias("pos"), F.ceil(F.col("n") / WIDTH).alias("n"),
        F.unhex(digest(F.array_join(F.transform(beside, _text), ""))).alias("digest"))
    return pointers, above


def _tree(leaves: DataFrame, top: bool = False) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Hash numbered leaves up to the root of each tree: the leaves' pointers, those of the nodes
    above them, ``tree, digest`` of every root, and the greatest height."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    first, level = _steps(leaves, 0, top)
    roots = leaves.where("n = 1").select("tree", "digest")
    nodes, height = None, 0
    while most > 1:
        most, height = -(-most // WIDTH), height + 1
        pointers, above = _steps(level.withColumn("row", F.lit(None).cast("string")), height, top)
        nodes = pointers.drop("row") if nodes is None else nodes.union(pointers.drop("row"))
        roots = roots.union(level.where("n = 1").select("tree", "digest"))
        level = above
    return first, first.drop("row").limit(0) if nodes is None else nodes, roots, height


def _jump(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Move every row's pointer on to where its ancestor points, and add that one's siblings."""
    far = nodes.select(F.col("node").alias("_at"), F.col("up").alias("_up"),
                       F.col("proof").alias("_proof"), F.col("subroot").alias("_subroot"))
    rows = rows.join(far, F.col("up") == F.col("_at"), "left")
    return rows.select(*[c for c in rows.columns if c not in (
        "up", "proof", "subroot", "_at", "_up", "_proof", "_subroot")],
        F.col("_up").alias("up"),
        F.when(F.col("_at").isNull(), F.col("proof")).otherwise(F.concat("proof", "_proof"))
        .alias("proof"), F.coalesce("subroot", "_subroot").alias("subroot"))


def prove(rows: DataFrame, group: Column, key: Column, leaf: Column) -> DataFrame:
    """Add ``leaf, subroot, root`` and ``proof`` to every row.

    ``leaf`` is the row's digest as text (see ``row_digest``). A proof lists, from the leaf to the
    root, the digests left and right of the way; ``fold`` leads a leaf along it. Columns of
    ``rows`` with these names are replaced.
    """
    added = ["leaf", "subroot", "root", "proof"]
    kept = [c for c in rows.columns if c not in added]
    # Null sorts before every other group, and other names keep their order behind a letter.
    tree = F.coalesce(F.concat(F.lit("g"), group.cast("string")), F.lit(""))
    leaves = staged(rows.select(tree.alias("tree"), key.alias("key"), F.unhex(leaf).alias("digest"),
                                F.struct(*kept).alias("row")), "merkle-leaves")
    leaves, nodes, roots, height = _tree(numbered(leaves, ["key", "digest"]))

    tops = numbered(roots.select(F.lit(_TOP).alias("tree"), "digest", F.col("tree").alias("row")),
                    ["row"])
    entries, above, root, top_height = _tree(tops, top=True)
    root = root.first()
    none = F.lit(None).cast("binary")
    # What passes a group's entry in the top tree learns the group's root there.
    nodes = staged(nodes.withColumn("subroot", none)
                   .union(entries.drop("row").withColumn("subroot", F.col("digest")))
                   .union(above.withColumn("subroot", none)).drop("digest"), "merkle-nodes")
    leaves = leaves.withColumn("subroot", none)
    reach, depth = 1, height + 1 + top_height
    while reach <= depth:
        leaves = _jump(leaves, broadcast_if_small(nodes, MOST_BROADCAST))
        reach *= 2
        # Only nodes that far above the leaves are anyone's next ancestor.
        ahead = F.col("node.height").between(0, reach - 1) & (F.col("node.tree") != _TOP)
        nodes = staged(_jump(nodes, broadcast_if_small(nodes, MOST_BROADCAST)).where(~ahead),
                       "merkle-nodes")
    return leaves.select("row.*", _text(F.col("digest")).alias("leaf"),
                         _text(F.col("subroot")).alias("subroot"),
                         F.lit(bytes(root.digest).hex() if root else None).cast("string")
                         .alias("root"), "proof")
