"""The history of a table over all its delivered snapshots.

Every day on which a sound snapshot arrived is a state of the whole table: the union of each
folder's newest delivery so far.  A row's versions are the runs of consecutive states that
hold it unchanged, found with one window per key instead of a merge per snapshot, so the
result depends on the deliveries alone and a rerun gives it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.config import cut_lineage
from feedlake.operators import deliveries, loads
from feedlake.schemas import LAKE_SCHEMAS, SNAPSHOTS


def snapshot_states(judged: DataFrame, entry: str) -> tuple[list, DataFrame]:
    """The times of the states, and which deliveries make each: ``archive_path``, ``delivery_no``, ``state`` (from 1).

    A state is a day on which a sound archive with ``entry`` came; its time is that of the day's last one.
    """
    sound = (judged.where((F.col("status") == "ok") & F.array_contains("entries", entry))
             .withColumn("day", F.to_date("modification_time")))
    times = sound.groupBy("day").agg(F.max("modification_time").alias("as_of")).orderBy("day").collect()  # calendar days
    row = F.struct("archive_path", "delivery_no")
    newest = sound.groupBy("folder", "day").agg(F.max_by(row, "delivery_no").alias("d"))
    until = F.lead("day").over(Window.partitionBy("folder").orderBy("day"))
    days = F.array(*[F.struct(F.lit(t.day).alias("day"), F.lit(i).alias("state")) for i, t in enumerate(times, 1)])
    current = F.filter(days, lambda s: (s["day"] >= F.col("day")) & (F.col("until").isNull() | (s["day"] < F.col("until"))))
    if not times:
        return [], newest.select("d.*", F.lit(1).alias("state"))
    return [t.as_of for t in times], newest.withColumn("until", until).select("d.*", F.explode(current.state).alias("state"))


def version_runs(states: DataFrame, key: str, attributes: list[str], times: list) -> DataFrame:
    """Type-2 versions of the rows of numbered ``states`` (``key``, ``attributes``, ``state``).

    ``times[n]`` is when state n began.  Of several rows of a key in one state the greatest counts, in the
    order of ``attributes``, nulls lowest.
    """
    one = states.groupBy(key, "state").agg(F.max(F.struct(*attributes)).alias("row"))
    by_state = Window.partitionBy(key).orderBy("state")
    goes_on = (F.lag("state").over(by_state) == F.col("state") - 1) & F.lag("row").over(by_state).eqNullSafe(F.col("row"))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = (one.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_state))
            .groupBy(key, "run").agg(F.first("row").alias("row"), F.min("state").alias("a"), F.max("state").alias("b")))
    at = F.array(*[F.lit(t).cast("timestamp_ntz") for t in times])
    return runs.select(key, *[F.col(f"row.{c}").alias(c) for c in attributes], F.get(at, "a").alias("valid_from"),
                       F.get(at, F.col("b") + 1).alias("valid_to"), (F.col("b") == len(times) - 1).alias("is_current"))


def fold_snapshots(table: DataFrame, feed: DataFrame, snapshot: str, key: str, valid_from: str) -> tuple[DataFrame, DataFrame]:
    """The history of ``table``, valid from ``valid_from``, over all snapshots in ``feed``; and the verdict on each archive.

    Unsound archives and days without a sound one change nothing; records that fail the table's types are dropped.
    """
    columns, entry = LAKE_SCHEMAS[SNAPSHOTS[snapshot]].names, f"{snapshot}.csv"
    staged = deliveries.stage(loads.snapshot_archives(feed, [snapshot]), [entry])
    judged = cut_lineage(deliveries.verdicts(staged))
    times, members = snapshot_states(judged, entry)
    rows = loads.good_rows(loads.type_records(staged, entry), SNAPSHOTS[snapshot], ("archive_path", "delivery_no"))
    delivered = rows.join(F.broadcast(members), ["archive_path", "delivery_no"]).select(*columns, "state")
    states = table.select(*columns, F.lit(0).alias("state")).unionByName(delivered)
    attributes = [c for c in columns if c != key]
    return version_runs(states, key, attributes, [valid_from, *times]), judged
