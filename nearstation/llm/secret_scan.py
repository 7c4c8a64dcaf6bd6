"""Find passwords, keys and tokens in texts, by their form and by their randomness.

Three forms are certain: an assignment to a name such as ``password``, an
access key id, and a long hexadecimal string. Other secrets give themselves
away only by looking random. Each run of 20 or more characters of the Base64
alphabets takes a battery of tests, under the encoding its characters suggest:

- **uniformity:** chi-squared of its character counts against equal shares;
- **runs:** how often it changes between capitals, small letters, digits and signs;
- **serial correlation:** of each character's code with the next one's.

A secret must be consistent with randomness under all three tests, so that
``abcdefgh...`` is none, and improbable as ordinary text. Both are judged by the
string's length, as short strings say little. So many strings are tested that
some ordinary ones look random by chance. The false-discovery rule bounds their
share: within each band of lengths, the limit is the lowest score whose expected
number of chance hits is at most 1% of the strings that reach it. It follows
from counts over the whole table.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import read_table

# Certain forms in the order of their names: pattern, the group whose length counts, its least length.
FORMS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # whole runs, as the first match takes all of one
}
RANDOM = "random"
KINDS = [*FORMS, RANDOM]

# Strings to test. A longer run is tested in pieces of up to 512 characters, none under 20.
_SIGN = "[A-Za-z0-9+/_-]"
CANDIDATE = f"{_SIGN}{{20,512}}(?!{_SIGN}{{1,19}}(?!{_SIGN}))"

# Encodings, most special first: pattern, alphabet size, chance that two neighbours differ in class.
ENCODINGS = [
    ("[0-9a-f]+|[0-9A-F]+", 16, 0.469),
    ("[A-Z2-7]+", 32, 0.305),
    ("[0-9a-z]+|[0-9A-Z]+", 36, 0.401),
    (f"{_SIGN}+", 64, 0.645),
]
# Ordinary text: chance that two or three of its characters are equal, and that neighbours differ in class.
TEXT_PAIRS, TEXT_TRIPLES, TEXT_CHANGES = 0.0655, 0.0053, 0.3

CONSISTENT = 3.3  # standard deviations from randomness that a secret may have in one test
LENGTH_BANDS = [24, 32, 48]  # first lengths of the second and later bands
STEPS = 10  # score steps for each standard deviation, in counting
TOP_SCORE = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _running_sum(values: Column) -> Column:
    """Running sums of an array of whole numbers, by blocks, so that long arrays stay cheap."""

    def extended(sums: Column, x: Column) -> Column:
        return F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x))

    none = F.array().cast("array<int>")
    starts = F.sequence(F.lit(1), F.size(values), F.lit(256))
    blocks = F.transform(starts, lambda start: F.aggregate(F.slice(values, start, 256), none, extended))

    def joined(inner: Column) -> Column:
        ends = F.aggregate(F.transform(inner, lambda b: F.element_at(b, -1)), F.array(F.lit(0)), extended)
        return F.flatten(F.zip_with(inner, F.slice(ends, F.lit(1), F.size(inner)), lambda b, before: F.transform(b, lambda x: x + before)))

    return _let(blocks, joined)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """The pattern's matches from left to right: ``start``, ``end`` (exclusive) and the text of ``group``.

    Spark gives the matches of a pattern and the text between them, but not
    their places; these are running sums of both lengths.
    """

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, F.char_length)
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), lengths, lambda gap, n: F.char_length(gap) + n)
        picked = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        spans = F.arrays_zip(_let(steps, _running_sum).alias("end"), lengths.alias("n"), picked.alias("value"))
        return F.transform(spans, lambda s: F.struct(
            (s["end"] - s["n"]).alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return _let(F.split(text, pattern, -1), lambda gaps: F.when(F.size(gaps) > 1, _let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: placed(found, gaps))).otherwise(none))


def _by_encoding(value: Column, place: int) -> Column:
    chosen = None
    for encoding in ENCODINGS[:-1]:
        fits = F.rlike(value, F.lit(f"^(?:{encoding[0]})$"))
        chosen = F.when(fits, encoding[place]) if chosen is None else chosen.when(fits, encoding[place])
    return chosen.otherwise(ENCODINGS[-1][place])


def randomness(value: Column) -> Column:
    """How far ``value`` is from ordinary text, in standard deviations; null if it isn't consistent with randomness.

    For strings of two or more characters of the Base64 alphabets.
    """
    n = F.char_length(value).cast("double")
    size, changes = _by_encoding(value, 1).cast("double"), _by_encoding(value, 2)
    characters = F.split(value, "")
    squares = _total(F.transform(F.array_distinct(characters), lambda c: F.pow(n - F.char_length(F.replace(value, c, F.lit(""))), F.lit(2.0))))
    runs = F.char_length(F.regexp_replace(value, "[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+", "x")) - 1.0
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))

    def serial(x: Column) -> Column:
        """Correlation of neighbours times the root of the length: a standard deviation is 1."""
        def centred(d: Column) -> Column:
            spread = _total(F.transform(d, lambda v: v * v))
            pairs = _total(F.zip_with(F.slice(d, F.lit(1), F.size(d) - 1), F.slice(d, F.lit(2), F.size(d) - 1), lambda a, b: a * b))
            return F.when(spread > 0, pairs / spread).otherwise(F.lit(1.0)) * F.sqrt(n)
        return _let(_total(x) / n, lambda mean: _let(F.transform(x, lambda v: v - mean), centred))

    def scored(s: Column) -> Column:
        chi_squared = s["size"] * s["squares"] / n - n
        uneven = (chi_squared - (s["size"] - 1)) / F.sqrt(2 * (s["size"] - 1) * (n - 1) / n)
        steady = ((n - 1) * s["changes"] - s["runs"]) / F.sqrt((n - 1) * s["changes"] * (1 - s["changes"]))
        consistent = (uneven <= CONSISTENT) & (steady <= CONSISTENT) & (F.abs(serial(codes)) <= CONSISTENT)
        # The share of equal pairs is chi-squared on another scale; text has more of them than a random string.
        equal_pairs = ((chi_squared + n) / s["size"] - 1) / (n - 1)
        deviation = F.sqrt(4 * (TEXT_TRIPLES - TEXT_PAIRS**2) / n + 2 * TEXT_PAIRS / (n * (n - 1)))
        lively = (s["runs"] - (n - 1) * TEXT_CHANGES) / F.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))
        return F.when(consistent, ((TEXT_PAIRS - equal_pairs) / deviation + lively) / math.sqrt(2))

    return _let(F.struct(size.alias("size"), changes.alias("changes"), squares.alias("squares"), runs.alias("runs")), scored)


def _band(length: Column) -> Column:
    return sum((F.when(length >= first, 1).otherwise(0) for first in LENGTH_BANDS), F.lit(0))


def random_limits(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> list[float]:
    """For each band of lengths, the least score at which at most ``false_share`` of the hits are by chance.

    Counts the strings of the whole table by band and score step. A band in
    which no step will do gets an infinite limit. Only one number for each
    band goes to the driver.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0))).alias("value"))
    step = F.least(F.greatest(F.floor(randomness(F.col("value")) * STEPS), F.lit(0)), F.lit(TOP_SCORE * STEPS))
    counts = found.select(_band(F.char_length("value")).alias("band"), F.coalesce(step, F.lit(0)).cast("int").alias("step")).groupBy("band", "step").count()
    chances = F.array(*[F.lit(math.erfc(i / STEPS / math.sqrt(2)) / 2) for i in range(TOP_SCORE * STEPS + 1)])
    # At most one row for each band and step, whatever the table's size.
    by_band = counts.groupBy("band").agg(F.sum("count").alias("tested"), F.collect_list(F.struct("step", "count")).alias("steps"))
    reached = F.transform("steps", lambda s: F.struct(s["step"].alias("step"), _total(F.transform(
        F.filter("steps", lambda other: other["step"] >= s["step"]), lambda other: other["count"].cast("double"))).alias("hits")))
    allowed = F.filter(reached, lambda s: (s["step"] > 0) & (F.col("tested") * F.get(chances, s["step"]) <= false_share * s["hits"]))
    least = by_band.select("band", F.array_min(F.transform(allowed, lambda s: s["step"])).alias("step"))
    limits = [math.inf] * (len(LENGTH_BANDS) + 1)
    for row in least.collect():
        if row.step is not None:
            limits[row.band] = row.step / STEPS
    return limits


def find_secrets(docs: DataFrame, text: str = "text", column: str = "secrets", false_share: float = 0.01) -> DataFrame:
    """``docs`` with an array of the secrets in each text: ``kind``, ``start``, ``end``, ``value``.

    Places count code points from 0, the end is exclusive. Spans are sorted by
    start, then in the order of ``KINDS``. Certain forms may overlap each
    other; a ``random`` span that overlaps one of them is left out. A null or
    empty text has none. Every row is scanned on its own, so repeated and null
    keys make no difference. A column of the same name is replaced.
    """
    limits = random_limits(docs, text, false_share)
    body = F.coalesce(F.col(text), F.lit(""))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"), s["value"].alias("value")))

    certain = []
    for kind, (pattern, group, least) in FORMS.items():
        long_enough = F.filter(_matches(body, pattern, group), lambda s: F.char_length(s["value"]) >= least)
        certain.append(spans(kind, long_enough))
    limit = F.array(*[F.lit(x) for x in limits])

    def is_random(s: Column) -> Column:
        return F.coalesce(randomness(s["value"]) >= F.get(limit, _band(F.char_length(s["value"]))), F.lit(False))

    def with_random(known: Column) -> Column:
        def apart(s: Column) -> Column:
            return ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.concat(known, spans(RANDOM, F.filter(_matches(body, CANDIDATE, 0), lambda s: apart(s) & is_random(s))))

    names = F.array(*[F.lit(k) for k in KINDS])
    found = F.transform(F.array_sort(_let(F.concat(*certain), with_random)), lambda s: F.struct(
        F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return docs.withColumn(column, found)


def without_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every found value replaced, wherever it stands."""
    return F.aggregate(secrets, text, lambda masked, s: F.replace(masked, s["value"], F.lit(mask)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by form, a digest of the certain spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    certain = F.filter(secrets, lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )
