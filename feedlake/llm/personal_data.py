"""Personal data in texts: exact patterns, and weakly supervised detection of secrets.

E-mail and IP addresses, card and phone numbers are found by patterns with exact
rules.  Other confidential values -- access tokens, passwords, account numbers --
have no fixed form.  For these, labelers look at every code-like value of the
corpus: its shape (patterns), known key words before it (a gazetteer) and the
characters around it (context).  Expectation-maximisation over the counts of their
votes estimates how reliable each labeler is and how likely each pattern of votes
is a secret; a logistic classifier on the value's own features is trained on these
probabilities and decides.  No labelled data is needed.

Everything that touches rows is DataFrame expressions.  The driver only sees counts
per combination of votes and features, whose number is fixed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, fresh_dir

#: Patterns in Java syntax.  Possessive quantifiers and look-behinds do not change what
#: matches; they keep the time linear and the stack flat on long texts.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this has no match, which is quicker to see.
_NEEDED = {"email": "@", "phone": "+"}
SECRET = "secret"
#: Values a secret may be: long runs of letters, digits and joining signs that hold a digit.  Signs before
#: the first letter or digit belong to the match, so that every run is looked at once, but not to the value.
VALUE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
LEAST_LENGTH = 8
KEY_WORDS = ["account", "api", "auth", "clave", "contraseña", "credential", "iban", "jeton", "kennwort", "key",
             "konto", "passport", "password", "passwort", "passwd", "pin", "private", "pwd", "schlüssel", "secret",
             "ssn", "token"]
#: Characters before a value in which labelers look.
CONTEXT = 24


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    total = F.lit(0)
    for place in range(1, 20):  # from the right; past the left end the substring is empty
        digit = F.coalesce(F.try_to_number(F.nullif(F.substring(F.reverse(digits), place, 1), F.lit("")), F.lit("9"))
                           .cast("int"), F.lit(0))
        total += digit if place % 2 else F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return total % 10 == 0


def _passes() -> Column:
    """Whether a match keeps to the rules of its kind that the pattern does not state."""
    match, digits = F.col("match"), F.regexp_replace("match", "[^0-9]", "")
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(F.col("kind") == "ip", match.rlike(rf"^{part}(\.{part}){{3}}$"))
            .when(F.col("kind") == "card", F.length(digits).between(13, 19) & _luhn(digits))
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _matches(documents: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Leftmost non-overlapping matches: doc_id, kind, start and end (code points), match, text before and after."""
    text = F.coalesce("text", F.lit(""))

    def found(kind: str, pattern: str) -> Column:
        hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.when(F.contains(text, F.lit(_NEEDED[kind])), hits) if kind in _NEEDED else hits

    hits = documents.select("doc_id", text.alias("text"), *[found(k, p).alias(k) for k, p in patterns.items()])
    some = F.lit(False)
    for kind in patterns:
        some |= F.size(kind) > 0
    # The pieces between the matches give the places; only texts with matches are cut.
    each = F.array(*[F.when(F.size(k) > 0, F.struct(F.lit(k).alias("kind"), F.col(k).alias("found"),
                                                   F.split("text", p, -1).alias("between")))
                     for k, p in patterns.items()])
    rows = (hits.where(some).select("doc_id", F.explode_outer(each).alias("m")).where("m is not null")
            # Made before they become rows, or each row would carry all matches of its text.
            .select("doc_id", "m.kind", F.expr(
                "transform(m.found, (x, i) -> named_struct('match', x, 'gap', length(get(m.between, i)), "
                "'before', right(get(m.between, i), 40), 'after', left(get(m.between, i + 1), 8)))").alias("found"))
            .select("doc_id", "kind", F.posexplode("found").alias("i", "x"))
            .select("doc_id", "kind", "i", "x.*"))
    so_far = Window.partitionBy("doc_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return rows.withColumn("end", end).select("doc_id", "kind", (F.col("end") - F.length("match")).alias("start"),
                                              "end", "match", "before", "after")


def _votes() -> dict[str, Column]:
    """The labelers: 1 for a secret, 0 against, null for no opinion."""
    value, before = F.col("match"), F.lower(F.right("before", F.lit(CONTEXT)))
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    return {
        "hexadecimal": F.when(value.rlike("^(?:[0-9a-f]{20,}|[0-9A-F]{20,})$") & ~value.rlike("^[0-9]+$"), 1),
        "long_mix": F.when((F.length(value) >= 20) & (digits >= 4) & value.rlike("[A-Za-z]"), 1)
                    .when(F.length(value) < 12, 0),
        "key_word": F.when(before.rlike("(?:" + "|".join(KEY_WORDS) + ")"), 1).otherwise(0),
        "assigned": F.when(before.rlike("[=:]\\s*[\"'`]?$"), 1).when(before.rlike("\\pL\\s+$"), 0),
        "plain_number": F.when(value.rlike("^[0-9-]+$"), 0),
    }


def _features() -> dict[str, Column]:
    """Yes-or-no features of a value and its place, for the classifier."""
    value, before = F.col("match"), F.lower(F.right("before", F.lit(CONTEXT)))
    share = F.length(F.regexp_replace("match", "[^0-9]", "")) / F.length("match")
    return {"long": F.length(value) >= 16, "very_long": F.length(value) >= 28, "some_digits": share >= 0.2,
            "only_digits": share == 1, "letters_in_word": value.rlike("[A-Za-z]{6,}"), "joined": value.rlike("[_-]"),
            "after_sign": before.rlike("[=:\"'`]\\s*$"), "quoted": F.col("after").rlike("^[\"'`]"),
            "key_near": before.rlike("(?:" + "|".join(KEY_WORDS) + ")")}


def reliabilities(counts: list[tuple[tuple[int | None, ...], int]], rounds: int = 100) -> list[float]:
    """Probability of a secret for each vote pattern, by expectation-maximisation over their counts.

    The labelers are taken as independent given the truth.  Starts from the majority of votes.
    """
    belief = []
    for votes, _ in counts:
        given = [v for v in votes if v is not None]
        belief.append((sum(given) + 0.5) / (len(given) + 1))
    labelers = range(len(counts[0][0]) if counts else 0)
    for _ in range(rounds):
        mass = [sum(n * (b if z else 1 - b) for (_, n), b in zip(counts, belief, strict=True)) for z in (0, 1)]
        rates = []  # labeler -> chance of each vote, given the truth; smoothed towards better than chance
        for j in labelers:
            rate = {}
            for z in (0, 1):
                seen = {v: sum(n * (b if z else 1 - b) for (votes, n), b in zip(counts, belief, strict=True)
                               if votes[j] == v) for v in (0, 1, None)}
                total = mass[z] + 3
                rate[z] = {v: (seen[v] + (1.8 if v == z else 0.2 if v is not None else 1)) / total for v in seen}
            rates.append(rate)
        share = (mass[1] + 1) / (sum(mass) + 2)
        for i, (votes, _) in enumerate(counts):
            odds = math.log(share / (1 - share))
            odds += sum(math.log(rates[j][1][votes[j]] / rates[j][0][votes[j]]) for j in labelers)
            belief[i] = 1 / (1 + math.exp(-max(min(odds, 50), -50)))
    return belief


def logistic(rows: list[tuple[tuple[int, ...], float, float]], rounds: int = 400, rate: float = 0.5) -> list[float]:
    """Weights (bias first) of a logistic classifier for (features, share of positives, weight) rows."""
    weights = [0.0] * (1 + len(rows[0][0]) if rows else 1)
    total = sum(n for _, _, n in rows)
    for _ in range(rounds):
        step = [-0.001 * w for w in weights]
        for x, y, n in rows:
            score = weights[0] + sum(w for w, on in zip(weights[1:], x, strict=True) if on)
            error = n / total * (y - 1 / (1 + math.exp(-max(min(score, 50), -50))))
            step[0] += error
            for k, on in enumerate(x):
                step[k + 1] += error * on
        weights = [w + rate * 4 * s for w, s in zip(weights, step, strict=True)]
    return weights


def _secrets(values: DataFrame) -> DataFrame:
    """The ``values`` (rows of matches) that the trained classifier takes for secrets."""
    votes, features = _votes(), _features()
    marked = values.select("doc_id", "start", "end", *[v.cast("int").alias(f"v_{k}") for k, v in votes.items()],
                           *[f.cast("int").alias(f"f_{k}") for k, f in features.items()])
    v, f = [f"v_{k}" for k in votes], [f"f_{k}" for k in features]
    counts = marked.groupBy(*v, *f).count().collect()  # at most 3^5 * 2^9 combinations, few in practice
    if not counts:
        return values.select("doc_id", "start", "end").limit(0)
    patterns: dict[tuple, int] = {}
    for r in counts:
        key = tuple(r[c] for c in v)
        patterns[key] = patterns.get(key, 0) + r["count"]
    belief = dict(zip(patterns, reliabilities(list(patterns.items())), strict=True))
    weights = logistic([(tuple(r[c] for c in f), belief[tuple(r[c] for c in v)], r["count"]) for r in counts])
    score = F.lit(weights[0])
    for name, weight in zip(f, weights[1:], strict=True):
        score += F.col(name) * weight
    return marked.where(score > 0).select("doc_id", "start", "end")


def find_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end) of all personal data in ``documents`` (``doc_id``, ``text``).

    Places are code points, the end exclusive.  Null and empty texts have no spans.
    Spans of different kinds may overlap; a secret never overlaps a span of another kind.
    """
    path = fresh_dir(documents.sparkSession, "personal-data")
    _matches(documents, PATTERNS | {SECRET: VALUE}).where(_passes()).write.parquet(path)
    rows = documents.sparkSession.read.parquet(path)
    exact = rows.where(F.col("kind") != SECRET).select("doc_id", "kind", "start", "end")
    other = exact.select(F.col("doc_id").alias("d"), F.col("start").alias("s"), F.col("end").alias("e"))
    value = F.regexp_replace("match", "^[_-]+", "")
    own = (rows.where(F.col("kind") == SECRET).where(F.length(value) >= LEAST_LENGTH)
           .withColumn("start", F.col("end") - F.length(value)).withColumn("match", value))
    own = own.join(other, (F.col("doc_id") == F.col("d")) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")),
                   "left_anti")
    return exact.unionByName(_secrets(own).select("doc_id", F.lit(SECRET).alias("kind"), "start", "end"))


def mask(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, as in ``<EMAIL>``.

    Spans that overlap become one, named for the first.  A column ``n_chars`` is kept right.
    """
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    block = F.sum(F.when(F.col("reached") > F.col("start"), 0).otherwise(1)).over(
        before.rowsBetween(Window.unboundedPreceding, 0))
    blocks = (find_spans(documents).withColumn("reached", reached).withColumn("block", block)
              .groupBy("doc_id", "block").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                              F.min_by("kind", F.struct("start", "kind")).alias("kind")))
    cuts = (blocks.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("cuts"))
            .withColumnRenamed("doc_id", "masked_id"))
    masked = F.expr("""concat(
        array_join(transform(cuts, (c, i) -> concat(
            substring(text, coalesce(get(cuts, i - 1).end, 0) + 1, c.start - coalesce(get(cuts, i - 1).end, 0)),
            '<', upper(c.kind), '>')), ''),
        substring(text, element_at(cuts, -1).end + 1))""")
    joined = documents.join(broadcast_if_small(cuts), F.col("doc_id") == F.col("masked_id"), "left")
    out = joined.withColumn("text", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("cuts").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the exact kinds, a digest of their places, and all spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kinds = [*PATTERNS, SECRET]
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind")
    count = {k: F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS}
    found = find_spans(documents).groupBy("doc_id").agg(F.array_sort(F.collect_list(span)).alias("all"),
                                                        *count.values())
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    exact = F.expr(joined.format(f"filter(all, s -> s.kind <> '{SECRET}')"))
    return (documents.select("doc_id").join(broadcast_if_small(found), "doc_id", "left")
            .select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in PATTERNS],
                    F.sha2(F.coalesce(exact, F.lit("")), 256).alias("base_sha256"),
                    F.coalesce(F.expr(joined.format("all")), F.lit("")).alias("spans")))
