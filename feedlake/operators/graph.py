"""Graph jobs on purchases, as iterated DataFrame joins.

Iterations cut their lineage through the shared checkpoint folder every few
rounds, so a lost executor recomputes at most those rounds and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, cut_lineage

# Rounds between checkpoints of an iterative job.
CHECKPOINT_EVERY = 10


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs."""
    return lines.select("order_id", "product_id").distinct()


def copurchase_pairs(lines: DataFrame, min_orders: int = 1, block_products: int = 1000) -> DataFrame:
    """Unordered product pairs bought in the same order, with the number of such orders.

    A product seen in fewer than ``min_orders`` orders cannot be in a pair
    seen that often, so such products are dropped before the self-join
    (an exact prune that also removes most one-off products).

    The self-join is keyed by (order, block of a, block of b): an order with
    ``k`` products has its products hashed into ``ceil(k / block_products)``
    blocks, so the pairs of a very large order are spread over many tasks
    instead of all landing on one.  Ordinary orders have one block and are
    joined as they are.  Each pair of an order is still produced exactly once.
    """
    op = order_products(lines)
    if min_orders > 1:
        frequent = (op.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= min_orders).select("product_id"))
        op = op.join(frequent, "product_id", "left_semi")
    sizes = op.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_products)).cast("int").alias("n_blocks"))
    blocked = (op.join(sizes, "order_id")
               .withColumn("blk", F.pmod(F.xxhash64("product_id"), F.col("n_blocks")).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    a = blocked.select("order_id", F.col("product_id").alias("product_a"), F.col("blk").alias("ba"),
                       others.alias("bb"))
    b = blocked.select("order_id", F.col("product_id").alias("product_b"), F.col("blk").alias("bb"),
                       others.alias("ba"))
    pairs = (a.join(b, ["order_id", "ba", "bb"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
    return pairs.where(F.col("n_orders") >= min_orders)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500) -> DataFrame:
    """Weighted PageRank of an undirected graph given as (src, dst, weight) pairs.

    Every edge is used in both directions; a vertex passes its rank to its
    neighbours in proportion to edge weight; teleport is uniform; ranks sum
    to 1.  Every :data:`CHECKPOINT_EVERY` rounds the ranks are checkpointed
    and compared with the previous checkpoint; iteration stops when the L1
    change over those rounds falls below ``tol``.
    """
    both = (edges.select(F.col("src"), F.col("dst"), F.col("weight"))
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")))
    out_w = both.groupBy("src").agg(F.sum("weight").alias("w_out"))
    links = cut_lineage(both.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("w_out")).alias("p")))
    vertices = cut_lineage(links.select(F.col("src").alias("v")).distinct())
    n = vertices.count()
    if n == 0:
        return vertices.select("v", F.lit(0.0).alias("rank"))
    ranks = cut_lineage(vertices.select("v", F.lit(1.0 / n).alias("rank")))
    # Decided once from the checkpointed ranks: broadcast them each round only
    # when their measured size is small; otherwise every round is a shuffle join.
    small = broadcast_if_small(ranks) is not ranks
    done = 0
    while done < max_iter:
        new = ranks
        for _ in range(CHECKPOINT_EVERY):
            # Every vertex has an edge, hence a contribution: no outer join needed.
            side = new.withColumnRenamed("v", "src")
            new = (links.join(F.broadcast(side) if small else side, "src")
                   .groupBy(F.col("dst").alias("v"))
                   .agg((F.lit((1 - damping) / n) + damping * F.sum(F.col("rank") * F.col("p")))
                        .alias("rank")))
        done += CHECKPOINT_EVERY
        new = cut_lineage(new)
        delta = (new.join(ranks.withColumnRenamed("rank", "old"), "v")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        ranks = new
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change after {max_iter} rounds")


def min_label_components(edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Connected components of a bipartite graph (left, right), labelled by the
    smallest right-side id reachable.

    Alternating min-label propagation: each left vertex takes the smallest
    label of its right neighbours, then each right vertex the smallest label of
    its left neighbours and then its label's own label (pointer jumping), until
    no label changes.  Returns (side, id, label).
    """
    e = cut_lineage(edges.select("left", "right").distinct())
    right = e.select(F.col("right").alias("id")).distinct().withColumn("label", F.col("id"))
    right = cut_lineage(right)
    # Label tables have one row per vertex of a side; broadcast them when that
    # is provably small, so a seller with a huge share of edges is not one task.
    small_right = broadcast_if_small(right) is not right
    left_ids = e.select(F.col("left").alias("id")).distinct()
    small_left = broadcast_if_small(left_ids) is not left_ids

    def side(df, small):
        return F.broadcast(df) if small else df

    for i in range(max_iter):
        left = (e.join(side(right.withColumnRenamed("id", "right"), small_right), "right")
                .groupBy(F.col("left").alias("id")).agg(F.min("label").alias("label")))
        new_right = (e.join(side(left.withColumnRenamed("id", "left"), small_left), "left")
                     .groupBy(F.col("right").alias("id")).agg(F.min("label").alias("label")))
        # Pointer jumping: a vertex also takes its label's label, which is in the
        # same component and never larger, so long chains shrink geometrically.
        jump = new_right.select(F.col("id").alias("label"), F.col("label").alias("jumped"))
        new_right = cut_lineage(
            new_right.join(side(jump, small_right), "label", "left")
            .select("id", F.least("label", F.coalesce("jumped", "label")).alias("label")))
        changed = (new_right.join(right.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        right = new_right
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} rounds")
    left = (e.join(side(right.withColumnRenamed("id", "right"), small_right), "right")
            .groupBy(F.col("left").alias("id")).agg(F.min("label").alias("label")))
    return (left.select(F.lit("left").alias("side"), "id", "label")
            .unionByName(right.select(F.lit("right").alias("side"), "id", "label")))
