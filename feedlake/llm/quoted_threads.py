"""Rebuilding conversations from messages that quote each other.

Replies often repeat what they answer, each line behind one ``>`` more than in the
original.  Each level of a quotation is one message's words: one level deep is what the
answered message itself said, deeper levels are what that one quoted.

Whole quotations are looked up first: the levels of a reply, moved up by one, are hashed
and joined with the levels of earlier messages, and the match over most levels counts.  So
equal bodies are told apart by what they answer, and a message without words of its own
is found by what it quotes.  Replies that this leaves over quote parts.  Their quoted
paragraphs, lines and sentences are joined with those of the messages' own words.
Quotations are then left out of the texts.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.config import cut_lineage

#: Quotation marks at the start of a line, with or without spaces between them.
_MARKS = r"^(?:>[ ]?)++"
#: Characters from which on a part of a quoted passage is looked up; of shorter ones, the longest of the passage.
_TELLING = 20


def _key(value: Column) -> Column:
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value, F.lit(2)).alias("b"))


def _lines(text: str) -> Column:
    """The lines of a text: ``level`` of quotation, and ``words`` in lower case without white space."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.replace(F.regexp_extract(line, _MARKS, 0), F.lit(" "), F.lit(""))).alias("level"),
        F.lower(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"(?U)\s+", "")).alias("words")))


def parse_quotations(messages: DataFrame) -> DataFrame:
    """Add ``own_text``, ``said`` and ``quoted`` to rows with ``text``.

    ``said`` has a key for the message's own words, one for these and the first level it quotes, and so on;
    ``quoted`` has the same for what it quotes, so that it begins like ``said`` of the answered message.
    Levels without words are left out.
    """
    own = F.filter(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: ~line.startswith(">"))
    rows = messages.withColumn("own_text", F.trim(F.array_join(own, "\n"))).withColumn("lines", _lines("text"))
    worded = F.filter("lines", lambda line: line.words != "")
    bodies = F.transform(F.array_sort(F.array_distinct(worded.level)), lambda level: F.struct(level.alias("level"), _key(
        F.array_join(F.filter("lines", lambda line: line.level == level).words, "")).alias("body")))

    def keys(bodies: Column, up: int) -> Column:
        moved = F.transform(bodies, lambda b: F.struct((b.level - up).alias("level"), b.body.alias("body")))
        return F.transform(moved, lambda _, i: _key(F.slice(moved, 1, i + 1)))

    return (rows.withColumn("bodies", bodies).withColumn("said", keys(F.col("bodies"), 0))
            .withColumn("quoted", keys(F.filter("bodies", lambda b: b.level > 0), 1)).drop("lines", "bodies"))


def _parts(messages: DataFrame, keys: list[str], quoted: bool) -> DataFrame:
    """(``keys``, level, key) of each paragraph, line and sentence that messages quote, or that they say themselves."""
    rows = messages.select(*keys, _lines("text").alias("lines"))
    levels = F.filter(F.array_distinct(F.col("lines.level")), lambda level: (level > 0) == F.lit(quoted))
    rows = rows.select(*keys, "lines", F.explode(levels).alias("level"))
    # Other levels' lines become form feeds, which part the passages of this one.
    text = F.array_join(F.transform("lines", lambda x: F.when(x.level == F.col("level"), x.words).otherwise("\f")), "\n")
    rows = rows.select(*keys, "level", F.explode(F.split(text, r"\n*\f[\n\f]*")).alias("passage"))
    paragraphs = F.transform(F.split("passage", "\n\n+"), lambda p: F.replace(p, F.lit("\n"), F.lit("")))
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, "(?<=[.!?\u3002\uff01\uff1f])")))
    rows = rows.select(*keys, "level", F.explode(F.array(paragraphs, F.split("passage", "\n+"), sentences)).alias("parts"))
    longest = F.array_max(F.transform("parts", F.length))
    rows = rows.select(*keys, "level", longest.alias("longest"), F.explode("parts").alias("part")).where("part != ''")
    if quoted:
        rows = rows.where(F.length("part") >= F.least(F.lit(_TELLING), "longest"))
    return rows.select(*keys, "level", _key(F.col("part")).alias("key")).distinct()


def _latest_earlier(said: DataFrame, quoted: DataFrame, within: list[str], order: str) -> DataFrame:
    """``quoted`` with ``reply_to``, the latest message before it that said the same key, and ``holders``, how many did.

    Both have ``within``, ``order``, ``level`` and ``key``.  One pass in time order finds them.
    """
    rows = (said.withColumn("original", F.col(order)).withColumn("asks", F.lit(False))
            .unionByName(quoted.withColumn("original", F.lit(None).cast(said.schema[order].dataType))
                         .withColumn("asks", F.lit(True))))
    earlier = Window.partitionBy(*within, "key").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("reply_to", F.max("original").over(earlier)).withColumn("holders", F.count("original").over(earlier))
            .where("asks and reply_to is not null").drop("original", "asks", "key"))


def _links(messages: DataFrame, parsed: DataFrame, within: list[str], order: str) -> DataFrame:
    """(``within``, ``order``, reply_to) of each message that quotes an earlier one."""
    keys = [*within, order]
    said = parsed.select(*keys, F.posexplode("said").alias("level", "key"))
    quoted = parsed.select(*keys, F.posexplode("quoted").alias("level", "key"))
    whole = cut_lineage(_latest_earlier(said, quoted, within, order).groupBy(*keys)
                        .agg(F.max_by("reply_to", "level").alias("reply_to")))
    left = cut_lineage(parsed.where(F.size("quoted") > 0).select(*keys).join(whole, keys, "left_anti"))
    if left.isEmpty():
        return whole
    quoted = cut_lineage(_parts(messages.join(left, keys, "left_semi"), keys, quoted=True))
    said = _parts(messages, keys, quoted=False).join(quoted.select(*within, "key").distinct(), [*within, "key"], "left_semi")
    # What few messages said tells more than a greeting; of equally rare parts, the latest message is meant.
    best = F.min_by("reply_to", F.struct("level", "holders", -F.col("reply_to")))
    return whole.unionByName(_latest_earlier(said, quoted, within, order).groupBy(*keys).agg(best.alias("reply_to")))


def link_replies(messages: DataFrame, within: list[str], order: str) -> DataFrame:
    """Link every message to the one it quotes, and place it in its conversation.

    ``messages`` has ``text``, the columns ``within`` (a mailbox, list or channel in which replies stay) and
    ``order``, a number which tells the messages of one such place apart and rises with time.  Returns the columns of
    ``messages`` with ``text`` free of quotations, and ``reply_to`` and ``thread`` (the ``order`` of the quoted and of the
    first message) and ``depth`` (replies before it).  If nothing is known of what the first level quotes, the next
    level counts.  A quotation of unknown texts links to nothing; of equal texts, the latest before the reply is meant.
    Rows with null keys stay, unlinked.
    """
    parsed = cut_lineage(parse_quotations(messages).drop("text"))
    placed = _threads(_links(messages, parsed, within, order), within, order)
    out = [c for c in messages.columns if c != "text"]
    return (parsed.join(placed, [*within, order], "left")
            .select(*out, F.col("own_text").alias("text"), "reply_to", F.coalesce("thread", order).alias("thread"),
                    F.coalesce("depth", F.lit(0)).alias("depth")))


def _threads(links: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add ``thread`` and ``depth`` to (``order``, ``reply_to``) links by doubling the steps taken towards the first message."""
    links = cut_lineage(links.select("*", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("moved")))
    while not links.where("moved").isEmpty():
        ahead = links.select(*within, F.col(order).alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        joined = links.where("moved").join(ahead, [*within, "thread"], "left")
        # Who has arrived at a first message stays there.
        links = cut_lineage(links.where("not moved").unionByName(
            joined.select(*within, order, "reply_to", F.coalesce("next", "thread").alias("thread"),
                          (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved"))))
    return links.drop("moved")


def as_chat(linked: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add ``position``: the place of each message in its thread, replies after what they answer."""
    return linked.withColumn("position", F.row_number().over(
        Window.partitionBy(*within, "thread").orderBy("depth", order)))
