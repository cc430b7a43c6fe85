"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, and every distinct code is indexed by each of them.  Codes
within distance ``s * (r + 1) - 1`` agree with the query up to ``r`` bits in at least one of the
``s`` segments.  So the search looks at segment radius 0, then 1 and so on, and a query is done
when its k-th verified distance is within what the radii so far cover.

The k-th distance found so far also bounds what the next radius may bring, so the join
drops farther codes itself.  A first bound comes from a few codes taken at random.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, cut_lineage

CODE_BITS = 64
#: Codes that give each query its first distance bound.
BOUND_CODES = 1000


def sign_codes(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add ``code``: bit i says whether component i is above its mean over all rows.

    Takes the first 64 components; missing ones, and null ones, count as not above.
    Rows without a vector are left out.
    """
    vectors = vectors.where(F.size(vector) > 0)
    parts = [F.get(vector, F.lit(i)) for i in range(CODE_BITS)]
    means = vectors.agg(*[F.avg(F.when(~F.isnan(p), p)).alias(f"m{i}") for i, p in enumerate(parts)]).first()
    code: Column = F.lit(0).cast("long")
    for i, part in enumerate(parts):
        if means[i] is not None:
            bit = F.when((part > means[i]) & ~F.isnan(part), F.lit(1)).otherwise(0).cast("long")
            code = code.bitwiseOR(F.shiftleft(bit, i))
    return vectors.withColumn("code", code)


def segment_bits(entries: int) -> int:
    """Segment width at which one segment value is shared by a few hundred codes."""
    return min(max(entries.bit_length() - 8, 8), 16)


def _segment(code: Column, number: Column, bits: int) -> Column:
    return F.call_function("shiftrightunsigned", code, number * bits).bitwiseAND((1 << bits) - 1)


def _first_bounds(queries: DataFrame, entries: DataFrame, rows: int) -> DataFrame:
    """Add ``bound``: a distance within which there are ``rows`` rows for sure."""
    some = [r.code for r in entries.select("code").orderBy(F.xxhash64("code")).limit(BOUND_CODES).collect()]
    if len(some) < rows:
        return queries.withColumn("bound", F.lit(CODE_BITS))
    codes = F.array(*map(F.lit, some))
    distances = F.array_sort(F.transform(codes, lambda c: F.bit_count(c.bitwiseXOR(F.col("query")))))
    return queries.withColumn("bound", F.get(distances, F.lit(rows - 1)))


def nearest(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` by Hamming distance, itself not counted.

    Both have ``id`` and ``code``.  Returns (query_id, neighbour_id, distance, place); equal distances
    are ordered by id.  If there are fewer than ``k`` other rows, all are returned.
    """
    rows = k + 1  # a query is among its own neighbours until the end
    # Equal codes are one entry with their smallest ids: no more of them can be in a result.
    place = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    entries = cut_lineage(codes.select("id", "code").withColumn("n", place).where(F.col("n") <= rows)
                          .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    bits = segment_bits(entries.count())
    segments = -(-CODE_BITS // bits)
    numbers = F.explode(F.expr(f"sequence(0, {segments - 1})")).alias("segment")
    index = entries.select("code", F.col("ids")[0].alias("first"), F.size("ids").alias("copies"), numbers)
    index = cut_lineage(index.withColumn("value", _segment(F.col("code"), F.col("segment"), bits)))
    waiting = cut_lineage(_first_bounds(queries.select(F.col("code").alias("query")).distinct(), entries, rows))
    found, done = None, []
    by_distance = Window.partitionBy("query").orderBy("distance", "first")
    so_far = F.sum("copies").over(by_distance.rowsBetween(Window.unboundedPreceding, 0))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
    for radius in range(bits + 1):
        flips = F.explode(F.expr(f"filter(sequence(0L, {(1 << bits) - 1}L), x -> bit_count(x) = {radius})"))
        probes = waiting.select("query", "bound", numbers).select("query", "bound", "segment", flips.alias("flip"))
        value = _segment(F.col("query"), F.col("segment"), bits).bitwiseXOR(F.col("flip"))
        near = (probes.select("query", "bound", "segment", value.alias("value")).join(index, ["segment", "value"])
                .where(distance <= F.col("bound")).select("query", "code", "first", "copies", distance.alias("distance")))
        near = near if found is None else near.unionByName(found.join(waiting, "query", "left_semi"))
        # The first row of every entry counts, so no result needs more than this many entries.
        found = near.distinct().withColumn("sum", so_far).withColumn("n", F.row_number().over(by_distance))
        found = cut_lineage(found.where(F.col("n") <= rows).drop("n"))
        full = found.where(F.col("sum") >= rows).groupBy("query").agg(F.min("distance").alias("reached"))
        found = found.drop("sum")
        covered = segments * (radius + 1) - 1 if radius < bits else CODE_BITS
        ready = full.where(F.col("reached") <= covered).select("query")
        done.append(found if radius == bits else found.join(ready, "query", "left_semi"))
        waiting = cut_lineage(waiting.join(ready, "query", "left_anti").join(full, "query", "left")
                              .select("query", F.least("bound", "reached").alias("bound")))
        if waiting.isEmpty():
            break
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
            .join(reduce(DataFrame.unionByName, done), "query").join(broadcast_if_small(entries), "code")
            .select("query_id", F.explode("ids").alias("neighbour_id"), "distance")
            .where("query_id <> neighbour_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten nearest embeddings, by binary code, of every embedding whose id is divisible by 20."""
    codes = cut_lineage(sign_codes(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
                        .select(F.col("vec_id").alias("id"), "code"))
    return nearest(codes, codes.where("id % 20 = 0"), k)
