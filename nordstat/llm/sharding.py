"""Sharding by a hierarchical weighted hash tree.

Regions hold racks and racks hold shards. A row descends the tree: at each
level every child draws a number from a hash of the row's key and the child's
path, the draw is scaled by the child's weight (the weights of the shards below
it), and the best draw wins. A change of weights moves rows only between the
changed subtree and its siblings; everything elsewhere stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> Tree:
    """A tree of equal weights over shards 0 to ``shards`` - 1, filled in order."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    No existing subtree changes its weight, so the only rows that move are
    those the new region wins, and they all land in the new shard.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(key: Column, node: dict, path: str) -> Column:
    """The shard below ``node`` that wins this key, all levels in one expression."""
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    draws = []
    for name, child in children:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        # -ln(u) / weight with u uniform in (0, 1): the least value wins in proportion to the weight.
        draws.append(-F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53))) / F.lit(float(_weight(child))))
    best = F.least(*draws) if len(draws) > 1 else draws[0]
    choice = None
    for (name, child), draw in zip(children, draws):
        below = _descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))
        choice = F.when(draw == best, below) if choice is None else choice.when(draw == best, below)
    return choice


def assign_shards(rows: DataFrame, tree: Tree, key: str, name: str = "shard") -> DataFrame:
    """Add the shard of each row; only ``key`` and the tree decide.

    Rows with the same key share a shard, so ``key`` should be fine-grained; a
    NULL key is a key like any other. Needs no shuffle.
    """
    if _weight(tree) <= 0:
        raise ValueError("the tree has no shard with a positive weight")
    return rows.withColumn(name, _descend(F.coalesce(F.col(key).cast("string"), F.lit("\0null")), tree, ""))
