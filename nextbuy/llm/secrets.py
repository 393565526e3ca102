"""Find secrets in texts: known forms, and strings that pass for random characters.

Known forms are matched by pattern. Every other long token that mixes letters and digits is compared with
two models: random characters of the encoding that its characters suggest, and ordinary identifiers and
paths. The ratio of its chances under the two is its evidence, which grows with its length. A token must also
pass a battery of randomness tests: evenness of the characters (chi-squared), runs above and below the middle
of the alphabet, and correlation of neighbours.

An ordinary token has a ratio of at most 1 on average. So the share of false finds is held at ``FALSE_SHARE``
by a step-up rule over the tokens of a text: the k-th largest ratio among n tokens must reach
n / (k * ``FALSE_SHARE``). Every text is judged alone, so one leaked key is found whatever else the corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
LEAST_CHANCE = 0.01  # so many random tokens are taken for ordinary ones by the battery
FALSE_SHARE = 0.01  # of the random-looking tokens reported in a text
SPANS = "array<struct<start:int,kind:int,stop:int>>"
# Each encoding, by the first pattern that a token fits, and its characters in order of value.
DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("hex", "^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+=*$", SMALL.upper() + "234567"),
    ("base36", "^[0-9a-z]+$", DIGITS + SMALL),
    ("base64", "", SMALL.upper() + SMALL + DIGITS + "+/"),
)
# Ordinary tokens, measured on the identifiers and paths in Python's own sources: how often a capital, small
# letter, digit or sign (rows) is followed by each of these, and the percentage of each letter from a to z.
FOLLOWED_BY = (
    (0.638, 0.210, 0.043, 0.109),
    (0.011, 0.812, 0.033, 0.144),
    (0.020, 0.082, 0.788, 0.110),
    (0.069, 0.763, 0.160, 0.008),
)
LETTER_SHARES = (
    7.8, 1.5, 4.5, 4.6, 11.6, 1.9, 1.7, 1.7, 6.4, 0.2, 0.7, 3.7, 3.5, 5.9, 6.1, 4.3, 0.3, 5.4, 9.6, 10.5, 3.1, 1.1, 0.8, 1.1, 1.7, 0.3,
)
SIGNS = "+/_=-"
SIGN_SHARE = 0.4


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def neighbours(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``use`` over all pairs of neighbours."""
    return total(F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values)), use))


def located(text: str, pattern: str, group: int = 0) -> Column:
    """Every match of ``pattern``, leftmost first and without overlap: its start and stop in
    characters, and the value of one of its groups."""
    column, regex = F.col(text), F.lit(pattern)
    gaps = F.transform(F.split(column, pattern, -1), F.length)
    matches = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(column, regex, F.lit(0)).alias("match"), F.regexp_extract_all(column, regex, F.lit(group)).alias("value"))
    matches = F.filter(matches, lambda m: m["match"].isNotNull())
    starts = lambda ms: F.aggregate(
        ms,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("found")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["match"])).alias("at"), F.array_append(acc["found"], acc["at"] + m["gap"]).alias("found"),
        ),
        lambda acc: acc["found"],
    )
    found = bound(matches, lambda ms: F.zip_with(ms, starts(ms), lambda m, start: F.struct(
        start.alias("start"), (start + F.length(m["match"])).alias("stop"), m["value"].alias("value"),
    )))
    return F.when(column.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,stop:int,value:string>>"))


def upper_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def chance_if_random(token: Column, alphabet: Column) -> Column:
    """How often a random string over ``alphabet`` looks at least as irregular as ``token``."""
    clipped = lambda z: F.least(F.greatest(z, F.lit(-9.0)), F.lit(9.0))
    one_sided = lambda z: -F.ln(upper_tail(clipped(z)))
    two_sided = lambda z: -F.ln(2 * upper_tail(clipped(F.abs(z))))
    n, size = F.length(token).cast("double"), F.length(alphabet).cast("double")

    def unevenness(plain: Column) -> Column:
        squares = total(F.transform(F.array_distinct(F.split(plain, "")), lambda c: F.pow(n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2.0))))
        return one_sided((size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n)))

    def runs(values: Column) -> Column:
        changes = neighbours(values, lambda a, b: ((a > size / 2) != (b > size / 2)).cast("double"))
        expected = bound(total(F.transform(values, lambda v: (v > size / 2).cast("double"))), lambda high: 2 * high * (n - high) / n)
        return two_sided(bound(expected, lambda e: F.when(e > 1, (changes - e) / F.sqrt(e * (e - 1) / (n - 1))).otherwise(9.0)))

    def serial(values: Column) -> Column:
        centred = bound(total(values) / n, lambda mean: F.transform(values, lambda v: v - mean))
        link = lambda d: bound(total(F.transform(d, lambda x: x * x)), lambda spread: F.when(spread > 0, (neighbours(d, lambda a, b: a * b) / spread + 1 / n) * F.sqrt(n)).otherwise(9.0))
        return two_sided(bound(centred, link))

    def battery(plain: Column) -> Column:
        values = F.transform(F.split(plain, ""), lambda c: F.position(c, alphabet).cast("double"))
        return F.greatest(unevenness(plain) + bound(values, lambda v: runs(v) + serial(v)), F.lit(0.0))

    plain = F.when(size == 16, F.lower(token)).otherwise(token)
    return bound(bound(plain, battery), lambda e: F.exp(-e) * (1 + e + e * e / 2))


def evidence(token: Column, alphabet: Column) -> Column:
    """The logarithm of how much likelier ``token`` is as random characters than as an ordinary token."""
    letters = [log(share / sum(LETTER_SHARES)) for share in LETTER_SHARES]
    chances = F.array(*map(F.lit, [*letters, *letters, *[log(1 / len(DIGITS))] * len(DIGITS), *[log(SIGN_SHARE)] * len(SIGNS)]))
    follows = F.array(*[F.lit(log(share)) for row in FOLLOWED_BY for share in row])
    places = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(SMALL.upper() + SMALL + DIGITS + SIGNS)) - 1)
    group = lambda place: F.when(place < 26, 0).when(place < 52, 1).when(place < 62, 2).otherwise(3)
    ordinary = lambda at: total(F.transform(at, lambda p: F.get(chances, p))) + bound(
        F.transform(at, group), lambda groups: neighbours(groups, lambda a, b: F.get(follows, 4 * a + b))
    )
    return -F.length(token) * F.ln(F.length(alphabet)) - bound(places, ordinary) + log(len(FOLLOWED_BY))


def random_looking(tokens: Column) -> Column:
    """The tokens that mix letters and digits and are taken for random characters of their encoding."""
    alphabet = lambda value: F.coalesce(*[F.when(value.rlike(pattern), F.lit(letters)) for _, pattern, letters in ENCODINGS])
    judged = lambda t: bound(alphabet(t["value"]), lambda letters: F.struct(
        t["start"].alias("start"), t["stop"].alias("stop"), t["value"].alias("value"), letters.alias("letters"), evidence(t["value"], letters).alias("evidence"),
    ))

    def reported(mixed: Column) -> Column:
        # No rank asks for less than the last one does.
        likely = F.filter(F.transform(mixed, judged), lambda t: t["evidence"] >= -log(FALSE_SHARE))
        passed = F.filter(likely, lambda t: chance_if_random(t["value"], t["letters"]) >= LEAST_CHANCE)
        asked = lambda nth: F.ln(F.size(mixed) / (FALSE_SHARE * (nth + 1))) - 1e-9
        best_first = lambda found: F.sort_array(F.transform(found, lambda t: t["evidence"]), asc=False)
        least = lambda found: F.array_min(F.filter(best_first(found), lambda e, nth: e >= asked(nth)))
        return bound(passed, lambda found: bound(least(found), lambda e: F.filter(found, lambda t: t["evidence"] >= e)))

    return bound(F.filter(tokens, lambda t: t["value"].rlike("[0-9]") & t["value"].rlike("[A-Za-z]")), reported)


def find_secrets(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The given ``columns`` of ``docs`` (all, if None) and ``secrets``: the (start, kind, stop) of every
    secret in ``text``, by start. ``kind`` is a place in ``KINDS``; positions count characters.

    Null and empty texts have none. Columns named ``secrets``, ``known`` or ``tokens`` are not kept. A
    random-looking token that overlaps a known form is left out.
    """
    of_kind = lambda found, kind: F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["stop"].alias("stop")))
    assigned = F.filter(located("text", ASSIGN, 2), lambda m: F.length(m["value"]) >= ASSIGN_VALUE)
    known = F.concat(of_kind(assigned, 0), of_kind(located("text", ACCESS), 1), of_kind(located("text", HEX), 2))
    found = [F.coalesce(known, F.array().cast(SPANS)).alias("known"), random_looking(located("text", TOKEN)).alias("tokens")]
    names = [c for c in columns or docs.columns if c not in ("secrets", "known", "tokens")]
    rows = docs.select(*names, *found)
    random = F.filter(F.coalesce("tokens", F.array()), lambda t: ~F.exists("known", lambda k: (k["start"] < t["stop"]) & (t["start"] < k["stop"])))
    return rows.withColumn("secrets", F.array_sort(F.concat("known", of_kind(random, 3)))).drop("known", "tokens")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document: how many of each known form, and where they are."""
    found = find_secrets(read_table(spark, tables, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of every secret; ``n_chars`` follows the text."""
    names = [c if c in ("text", "n_chars") else f"c{k}" for k, c in enumerate(docs.columns)]
    found = find_secrets(docs.toDF(*names))
    clean = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["text"]).otherwise(F.concat(acc["text"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit("[secret]"))).alias("text"),
        ),
        lambda acc: F.concat(acc["text"], F.substring("text", acc["at"] + 1, F.length("text"))),
    )
    some = F.size("secrets") > 0
    found = found.withColumn("text", F.when(some, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(some, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(names).toDF(*docs.columns)
