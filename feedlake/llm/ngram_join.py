"""Exact near-duplicate join on word n-grams through a token-group matrix.

A document is its set of distinct word shingles; two documents link when the
Jaccard similarity of their sets reaches a threshold.  Documents with equal
sets are folded into one first, so copies never multiply work.  Then:

1. *Tokens.*  The shingle hash space is cut into equal segments and all
   shingles of a set that fall into one segment make one token.  Linked sets
   differ in at most ``H`` shingles, and a differing shingle spoils one segment,
   so with ``m`` segments at least ``m - H`` agree.  A token stands for several
   shingles, so a passage that very many documents share does not by itself
   make them candidates of each other, as single shingles would.
2. *Groups.*  Linked sets share several tokens, so each set may leave out some of its most
   frequent ones.  Sets that share a token left in form a group around its smallest document, the
   leader.  The token column of the matrix says which group holds a token, so a family of
   ``k`` similar sets makes a few groups, not ``k``.
3. *Bound.*  A set is compared with a group only when the group's token union meets its
   own tokens, which every link needs.
4. *Check.*  In opened groups, sets are first compared by parity bitmaps: a bit is on if
   an odd number of a set's shingles hash to it, so two bitmaps never differ in more bits
   than the sets differ in shingles.  What is left is compared shingle by shingle, unless
   links already found connect the two.

No link between groups of documents is lost and nothing is capped.  Large groups are
cut into blocks that are compared pairwise in separate tasks, which emit the links that
connect their sets, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, fresh_dir, shuffles_freed, texts_in_small_batches
from feedlake.llm.components import smallest_reachable
from feedlake.llm.wordhash import hash_words, mix, row_chunks, shingles, utf8

#: Ratio between the largest set sizes of neighbouring size classes.
CLASS_RATIO = 1.5
#: Spare segments of a class, for those in which a set has no shingle.
SPARE_SEGMENTS, SPARE_SHARE = 4, 0.04

#: Least bits of a set's parity bitmap.  Larger sets have a power of two that is not below their size:
#: in a bitmap much smaller than the sets, any two of them look alike.
PARITY_BITS = 1024
PROFILE = ("doc_id long, n_shingles long, set_key_a long, set_key_b long, tokens array<long>, "
           "spare array<int>, parity array<long>")


def size_classes(threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per class: its smallest and largest set size, and the most shingles in which linked sets of it differ."""
    low, lows, highs = 1, [], []
    while low < 1 << 40:
        high = max(low, int(low * CLASS_RATIO))
        lows.append(low)
        highs.append(high)
        low = high + 1
    lows, highs = np.array(lows), np.array(highs)
    # |A ∩ B| >= t (|A| + |B|) / (100 + t), so |A Δ B| <= (100 - t) (|A| + |B|) / (100 + t).
    return lows, highs, 2 * highs * (100 - threshold) // (100 + threshold)


def segment_tokens(grams: np.ndarray, threshold: int, classes) -> tuple[np.ndarray, list[int]]:
    """Tokens of one sorted set: for its own size class and, if a linked larger set may lie in it, the next.

    A token's lowest bit says whether its class is odd.  Also returns, for even and odd classes, how many of the
    set's tokens may be left out: one less than it shares with every linked set.
    """
    lows, highs, most = classes
    own = int(np.searchsorted(highs, len(grams)))
    out, spare = [], [0, 0]
    for c in (own, own + 1):
        if c > own and 100 * len(grams) < threshold * lows[c]:
            break
        if most[c] == 0:
            continue  # linked sets of this class are equal
        m = int(most[c]) + 1 + SPARE_SEGMENTS + int(SPARE_SHARE * most[c])
        segment = (grams >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        filled = segment[starts]
        label = filled + np.uint64(c << 40)
        tokens = [mix(np.add.reduceat(mix(grams), starts) + mix(label))]
        if len(filled) <= most[c]:  # agreeing segments may all be empty ones
            empty = np.setdiff1d(np.arange(m, dtype=np.uint64), filled)
            tokens.append(mix(mix(empty + np.uint64(c << 40)) + np.uint64(1)))
        odd = c & 1
        out += [t >> np.uint64(1) << np.uint64(1) | np.uint64(odd) for t in tokens]
        largest = min(int(highs[c]), 100 * len(grams) // threshold)  # of the linked sets in this class
        spoiled = (100 - threshold) * (len(grams) + largest) // (100 + threshold)
        spare[odd] = max(len(filled) - spoiled - 1, 0)
    return np.concatenate(out) if out else np.zeros(0, np.uint64), spare


def _each_set(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    data, offsets = utf8(column)
    for a, b in row_chunks(offsets):
        hashes, bounds = hash_words(data, offsets[a:b + 1])
        for i in range(b - a):
            yield np.unique(shingles(hashes[bounds[i]:bounds[i + 1]], words))


def _list_column(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _profiles(words: int, threshold: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(threshold)
        for batch in batches:
            sizes, a, b, tokens, spare, parity = [], [], [], [], [], []
            for grams in _each_set(batch.column("text"), words):
                mixed = mix(grams)
                sizes.append(len(grams))
                a.append(mixed.sum(dtype=np.uint64))
                b.append(mix(mixed + np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                found = segment_tokens(grams, threshold, classes) if len(grams) else (grams, [0, 0])
                tokens.append(found[0])
                spare.append(found[1])
                bits = max(PARITY_BITS, 1 << len(grams).bit_length())
                odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                parity.append(np.packbits(odd.astype(bool)).view(np.uint64))
            longs = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *longs, _list_column(tokens),
                 pa.array(spare, pa.list_(pa.int32())), _list_column(parity)],
                ["doc_id", "n_shingles", "set_key_a", "set_key_b", "tokens", "spare", "parity"])
    return run


def _sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), _list_column(list(_each_set(batch.column("text"), words)))],
                ["doc_id", "grams"])
    return run


def opened_groups(profiles: DataFrame) -> DataFrame:
    """(leader, doc_id) for every set and group that share a token; groups of one set are left out.

    Of each set's tokens, the ``spare`` most frequent ones are left out.  Linked sets share more than that, so the
    rarest token that they share is in neither's left-out ones: passages that very many documents hold open no groups.
    """
    token = Window.partitionBy("token")
    shared = (profiles.select("doc_id", F.explode("tokens").alias("token"))
              .withColumn("sets", F.count(F.lit(1)).over(token)).where("sets > 1"))
    odd = F.col("token").bitwiseAND(1).cast("int")
    place = F.row_number().over(Window.partitionBy("doc_id", "odd").orderBy(F.desc("sets"), "token"))
    rare = (shared.join(profiles.select("doc_id", "spare"), "doc_id").withColumn("odd", odd).withColumn("place", place)
            .where(F.col("place") > F.get("spare", "odd")).select("doc_id", "token"))
    followers = (rare.select("doc_id", F.min("doc_id").over(token).alias("leader")).where("leader < doc_id")
                 .select("leader", "doc_id").distinct())
    return followers.unionByName(followers.select("leader", F.col("leader").alias("doc_id")).distinct())


def _in_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Give each row of ``members`` the pairs of blocks (``i`` <= ``j``) in which its group's sets are compared."""
    blocks = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "leader").withColumn("block", own)
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
            .drop("blocks", "other"))


def _column(table: pa.Table, name: str) -> np.ndarray:
    """A list column's values in a row, as unsigned 64-bit values."""
    return table.column(name).combine_chunks().flatten().to_numpy().view(np.uint64)


class _Bitmaps:
    """Parity bitmaps of several sizes, compared at the smaller size of two: halves of a bitmap fold by XOR."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.sizes, begins, self.folded = sizes, np.cumsum(sizes) - sizes, {}
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes >= size)
            place = np.zeros(len(sizes), np.int64)
            place[rows] = np.arange(len(rows))
            maps = np.empty((len(rows), size), np.uint64)
            for own in np.unique(sizes[rows]):
                same = rows[sizes[rows] == own]
                whole = flat[begins[same][:, None] + np.arange(own)]
                maps[place[same]] = np.bitwise_xor.reduce(whole.reshape(len(same), -1, size), axis=1)
            self.folded[size] = place, maps

    def differing(self, x: int, others: np.ndarray) -> np.ndarray:
        """Bits in which the bitmap of set ``x`` differs from each of the others."""
        size = np.minimum(self.sizes[others], self.sizes[x])
        out = np.zeros(len(others), np.int64)
        for s in np.unique(size):
            place, maps = self.folded[s]
            at = np.flatnonzero(size == s)
            out[at] = np.bitwise_count(maps[place[others[at]]] ^ maps[place[x]]).sum(1, dtype=np.int64)
        return out


def _compare(threshold: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the sets of one pair of blocks.

    Without ``grams``, returns the sets whose bitmaps allow a link to another one, as (leader, doc_id);
    with them, links (a, b) that connect all linked sets.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, sizes, block = (table.column(c).to_numpy() for c in ("doc_id", "n", "block"))
        lengths = pc.list_value_length(table.column("parity")).to_numpy().astype(np.int64)
        parity = _Bitmaps(_column(table, "parity"), lengths)
        exact = "grams" in table.column_names
        if exact:
            grams, ends = _column(table, "grams"), np.cumsum(sizes)
        across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        label, partner, links = np.arange(len(ids)), np.zeros(len(ids), bool), []
        for x in range(len(ids) - 1):
            rest = slice(x + 1, None)
            most = (sizes[rest] + sizes[x]) * (100 - threshold) // (100 + threshold)
            fits = np.abs(sizes[rest] - sizes[x]) <= most
            if across:
                fits &= block[rest] != block[x]
            near = np.flatnonzero(fits)
            near = near[parity.differing(x, near + x + 1) <= most[near]] + x + 1
            partner[near] = True
            partner[x] |= len(near) > 0
            for y in near if exact else ():
                if label[x] == label[y]:
                    continue
                shared = len(np.intersect1d(grams[ends[x] - sizes[x]:ends[x]], grams[ends[y] - sizes[y]:ends[y]], True))
                if (100 + threshold) * shared >= threshold * (sizes[x] + sizes[y]):
                    label[label == label[y]] = label[x]
                    links.append((min(ids[x], ids[y]), max(ids[x], ids[y])))
        if exact:
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            return pa.table({"a": a, "b": b})
        return table.select(["leader", "doc_id"]).filter(pa.array(partner))
    return run


def linked_pairs(documents: DataFrame, profiles: DataFrame, words: int, threshold: int,
                 block_sets: int = 1000) -> DataFrame:
    """(a, b): links between differing sets, enough to connect all that are linked; ids are the sets' first documents."""
    spark = documents.sparkSession
    path = fresh_dir(spark, "ngram-join")
    opened_groups(profiles).write.parquet(f"{path}/opened")
    sketch = profiles.select("doc_id", F.col("n_shingles").alias("n"), "parity")
    pair = ["leader", "i", "j"]
    opened = _in_block_pairs(spark.read.parquet(f"{path}/opened"), block_sets).join(sketch, "doc_id")
    (opened.groupBy(*pair).applyInArrow(_compare(threshold), "leader long, doc_id long").distinct()
     .write.parquet(f"{path}/near"))
    near = spark.read.parquet(f"{path}/near")
    near.select("doc_id").distinct().write.parquet(f"{path}/wanted")
    wanted = broadcast_if_small(spark.read.parquet(f"{path}/wanted"))
    (documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
     .mapInArrow(_sets(words), "doc_id long, grams array<long>").write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets").join(sketch, "doc_id")
    return (_in_block_pairs(near, block_sets).join(sets, "doc_id").groupBy(*pair)
            .applyInArrow(_compare(threshold), "a long, b long").distinct())


@shuffles_freed
@texts_in_small_batches
def near_duplicates(documents: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` percent or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable by links) and ``set_id``
    (smallest doc_id with the same set).  A text of fewer than ``words`` words
    is one shingle; null and blank texts have none and are linked with nothing.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "ngram-profiles")
    (documents.select("doc_id", "text").mapInArrow(_profiles(words, threshold), PROFILE)
     .write.parquet(path))
    profiles = spark.read.parquet(path)
    key = ["set_key_a", "set_key_b", "n_shingles"]
    firsts = profiles.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("set_id"), F.count(F.lit(1)).alias("copies"))
    copied = broadcast_if_small(firsts.where("copies > 1").select(*key, "set_id"))
    classes = (profiles.drop("tokens", "spare", "parity").join(copied, key, "left")
               .select("doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")))
    classes.write.parquet(f"{path}-classes")
    classes = spark.read.parquet(f"{path}-classes")
    repeats = classes.where("doc_id <> set_id").select("doc_id")
    unique = profiles.where("n_shingles > 0").join(broadcast_if_small(repeats), "doc_id", "left_anti")
    links = linked_pairs(documents, unique, words, threshold)
    reach = smallest_reachable(links).withColumnRenamed("id", "set_id")
    return (classes.join(broadcast_if_small(reach), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "set_id").alias("component_id"), "set_id"))


def first_of_each_group(documents: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """``documents`` without those that link, directly or over others, to one with a smaller doc_id."""
    spark = documents.sparkSession
    path = fresh_dir(spark, "near-copies")
    groups = near_duplicates(documents, words, threshold)
    # Once written, their size is known; guessed from the plan it is too large to broadcast, and whole texts would be shuffled.
    groups.where("doc_id <> component_id").select("doc_id").distinct().write.parquet(path)
    return documents.join(broadcast_if_small(spark.read.parquet(path)), "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: four-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, threshold=85)
