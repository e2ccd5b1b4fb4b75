"""Place rows on shards by a hierarchical weighted hash tree.

A topology is a tree of regions, racks and shards, the shards with weights. A key
descends it level by level: each child of a node draws ``-ln(u) / weight`` with ``u``
hashed from the key and the child's name, and the least draw wins. A child's chance is
its share of the weight, and a draw depends on nothing but key, name and weight. When a
weight changes, keys therefore move only into or out of the subtrees that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: region -> rack -> shard -> weight
Topology = dict[str, dict[str, dict[int, float]]]


def even_topology(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> Topology:
    """Shards 0 to ``shards - 1`` of equal weight, filling rack after rack."""
    tree: Topology = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region-{rack // racks_per_region}", {})
        region.setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Topology, shard: int, weight: float = 1.0) -> Topology:
    """The topology with one more shard in a region of its own.

    No other subtree's weight changes, so rows move only onto the new shard.
    """
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(key: Column, node: dict, path: str) -> Column:
    """The shard that ``key`` reaches below ``node``."""
    children = {name: child for name, child in node.items() if _weight(child) > 0}
    draws, below = [], []
    for i, (name, child) in enumerate(children.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 12)
        uniform = (bits.cast("double") + 0.5) / F.lit(float(2**52))
        draws.append(F.struct((-F.log(uniform) / F.lit(_weight(child))).alias("draw"), F.lit(i).alias("child")))
        below.append(_descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name))
    if len(below) == 1:
        return below[0]
    winner = F.least(*draws)["child"]
    reached = F.when(winner == 0, below[0])
    for i, shard in enumerate(below[1:], 1):
        reached = reached.when(winner == i, shard)
    return reached


def shard_of(key: Column, tree: Topology) -> Column:
    """The shard of ``key``; a null key is a key like any other."""
    if _weight(tree) <= 0:
        raise ValueError("the topology has no shard with a weight above 0")
    return _descend(key, tree, "").cast("int")


def with_slots(df: DataFrame, shard: str, order: list[str], slices: int = 64) -> DataFrame:
    """Add ``slot``: the rows of each shard numbered from 0 without gaps.

    Each shard is numbered in ``slices`` parts by the hash of ``order``, so no task sorts a
    whole shard; a small table of slice sizes gives each part its first number. Rows equal
    in ``order`` get neighbouring numbers in any order.
    """
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = cut.groupBy(F.col(shard).alias("_shard"), F.col("_slice").alias("_part")).count()
    earlier = sizes.select(
        F.col("_shard"), F.sequence(F.col("_part") + 1, F.lit(slices)).alias("_parts"), "count"
    ).select("_shard", F.explode("_parts").alias("_part"), "count")
    # At most slices + 1 rows for each shard.
    first = earlier.groupBy("_shard", "_part").agg(F.sum("count").alias("_first"))
    number = F.expr(f"row_number() over (partition by `{shard}`, _slice order by {', '.join(f'`{c}`' for c in order)})")
    joined = cut.withColumn("_number", number).join(
        F.broadcast(first), (F.col(shard) == F.col("_shard")) & (F.col("_slice") == F.col("_part")), "left"
    )
    slot = F.col("_number") - 1 + F.coalesce("_first", F.lit(0))
    return joined.withColumn("slot", slot.cast("long")).drop("_slice", "_shard", "_part", "_first", "_number")


def place_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Put each document on one of ``shards`` shards by its ``doc_id``.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, law ("key": the key and
    the number of shards decide), shard, slot (its place there), and grown_shard (its shard
    once one more is added, in a region of its own). A null text has no bytes. Repeated rows
    each get a slot, and other columns are left out.
    """
    tree = even_topology(shards)
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree, shards)).alias("grown_shard"),
    )
    numbered = with_slots(placed, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
