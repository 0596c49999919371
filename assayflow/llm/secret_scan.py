"""Find credentials in text: by their form, and by how random they look.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  A battery of tests then looks at every other long token.
The token's encoding is inferred from its characters, and three statistics
compare it with random strings of that encoding: chi-squared uniformity over
the alphabet, the number of runs, and the correlation of neighbours.  Together
they give one value, whose distribution for random strings is known.  That of
ordinary tokens is measured in the corpus itself, for each encoding and doubling
of length, and the share of ordinary tokens among those reported is kept low.
"""

from __future__ import annotations

import math
from functools import reduce
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayflow.llm.text import documents
from assayflow.session import checkpointed

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE = 12
SHORTEST = 20

# In the order in which spans that start together are listed.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}",
    "random": rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST},}}(?![A-Za-z0-9+/_-])",
}
BASE = ("assign", "access", "hex")

# Alphabets of usual encodings, the narrowest first.
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "decimal": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "lower": _LOWER,
    "base32": _LOWER.upper() + "234567",
    "base36": _DIGITS + _LOWER,
    "base62": _DIGITS + _LOWER.upper() + _LOWER,
    "base64": _DIGITS + _LOWER.upper() + _LOWER + "+/_-",
}

FALSE_DISCOVERIES = 0.05
# Before any are seen, ordinary tokens are taken to repeat characters as often as
# English letters do, and at least at twice the rate of random strings.  That
# counts as much as a few tokens of the corpus.
LETTER_REPEATS, LEAST_REPEATS = 0.066, 2.0
PRIOR_SPREAD, LEAST_SPREAD, PRIOR_TOKENS = 0.8, 0.5, 5.0
# Bounds of the cut, as normal deviates: one random string in a thousand is
# farther off than the first, and one in six is nearer than the second.
FARTHEST, NEAREST = 3.1, -1.0
_BINS_PER_UNIT = 20


def _matches(text: Column, kind: str) -> Column:
    """(kind, number, length of the text since the last match, match) of every match in a text."""
    pattern = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.transform(F.arrays_zip(found.alias("found"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap")), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), m["gap"].alias("gap"), m["found"].alias("found")))
    return F.when(text.rlike(pattern), rows)


def spans(docs: DataFrame) -> DataFrame:
    """``doc, kind, start, end, found`` of all pattern matches; ``end`` is exclusive, both count code points.

    ``doc`` is a hash of the row's id and text, so rows that repeat an id keep
    their own spans, and repeated rows share them.
    """
    text = F.coalesce("text", F.lit(""))
    lists = F.array_compact(F.array(*[_matches(text, kind) for kind in PATTERNS]))
    each = docs.select(document_key().alias("doc"), F.explode(F.flatten(lists)).alias("m")).select("doc", "m.*").distinct()
    upto = Window.partitionBy("doc", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = each.withColumn("end", F.sum(F.col("gap").cast("long") + F.length("found")).over(upto))
    long_enough = (F.col("kind") != "assign") | (F.length(F.regexp_extract("found", ASSIGNED, 2)) >= ASSIGNED_VALUE)
    return placed.where(long_enough).select("doc", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found")


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _sum(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def tested(tokens: DataFrame) -> DataFrame:
    """Adds ``encoding`` and ``level`` to rows with a token in ``found``.

    The level is the logarithm of a value that is chi-squared with three
    degrees of freedom for random strings and larger for others.
    """
    names = [(name, F.col("found").rlike("^[" + alphabet.replace("-", r"\-") + "]+$")) for name, alphabet in ENCODINGS.items()]
    encoding = F.coalesce(*[F.when(fits, F.lit(name)) for name, fits in names])
    alphabet = F.coalesce(*[F.when(F.col("encoding") == name, F.lit(letters)) for name, letters in ENCODINGS.items()])
    codes = F.transform(F.filter(F.split("found", ""), lambda c: c != ""), lambda c: F.instr(F.col("alphabet"), c) - 1)
    n, width, x = F.col("n"), F.col("width"), F.col("codes")
    table = (tokens.withColumn("encoding", encoding).withColumn("alphabet", alphabet).withColumn("width", F.length("alphabet"))
             .withColumn("codes", codes).withColumn("n", F.size("codes")))

    squares = _sum(F.array_distinct(x), lambda c: F.pow(F.size(F.filter(x, lambda y: y == c)), 2))
    uniform = (squares * width / n - n - (width - 1)) / F.sqrt(2 * (width - 1) * (n - 1) / n)

    pairs = F.arrays_zip(F.slice(x, F.lit(1), n - 1).alias("a"), F.slice(x, F.lit(2), n - 1).alias("b"))
    high = lambda c: 2 * c >= width
    same = F.size(F.filter(pairs, lambda p: high(p["a"]) == high(p["b"])))
    runs = (2 * same - (n - 1)) / F.sqrt(n - 1)
    off = lambda c: c - (width - 1) / 2
    serial = _sum(pairs, lambda p: off(p["a"]) * off(p["b"])) * 12 / (width * width - 1) / F.sqrt(n - 1)

    # In random strings the last two are correlated, since both look at neighbours.
    shared = 0.75 * width * width / (width * width - 1)
    table = table.select(*tokens.columns, "encoding", uniform.alias("uniform"), runs.alias("runs"), serial.alias("serial"), shared.alias("shared"))
    order = (F.col("runs") ** 2 - 2 * F.col("shared") * F.col("runs") * F.col("serial") + F.col("serial") ** 2) / (1 - F.col("shared") ** 2)
    return table.select(*tokens.columns, "encoding", F.log(F.greatest(F.col("uniform") ** 2 + order, F.lit(1e-4))).alias("level"))


def farthest_random(levels: np.ndarray, counts: np.ndarray, width: int, length: int, false_discoveries: float) -> float | None:
    """The level up to which tokens count as random; None if ordinary ones are too much like them.

    ``levels`` are logarithms of the chi-squared values of ``counts`` tokens.
    The tokens are a mixture of random ones, whose distribution is known, and
    ordinary ones, whose levels have a normal distribution that is fitted here.
    """
    excess = max(width * LETTER_REPEATS, LEAST_REPEATS) - 1
    prior = math.log(3 + (excess * length) ** 2 / (2 * (width - 1)))
    centre, spread, share = prior, PRIOR_SPREAD, 0.01
    # The density of the logarithm of a chi-squared value with three degrees of freedom.
    random = np.exp(1.5 * levels - np.exp(levels) / 2) / math.sqrt(2 * math.pi)
    for _ in range(500):
        ordinary = np.exp(-((levels - centre) / spread) ** 2 / 2) / (spread * math.sqrt(2 * math.pi)) + 1e-300
        weights = counts * (1 - share) * ordinary / (share * random + (1 - share) * ordinary)
        total = weights.sum() + PRIOR_TOKENS
        centre = (weights @ levels + PRIOR_TOKENS * prior) / total
        squares = weights @ (levels - centre) ** 2 + PRIOR_TOKENS * (PRIOR_SPREAD ** 2 + (prior - centre) ** 2)
        spread = max(math.sqrt(squares / total), LEAST_SPREAD)
        share = 1 - total / (counts.sum() + PRIOR_TOKENS)
    # Ordinary tokens that are near random ones on average also fall among them by chance.
    by_chance = math.exp((3 - math.exp(centre)) / 2)
    for distance in np.arange(FARTHEST, NEAREST, -0.1):
        level = math.log(3 * (distance * (2 / 27) ** 0.5 + 1 - 2 / 27) ** 3)
        random_below = NormalDist().cdf(distance)
        wrong = (1 - share) * max(NormalDist(centre, spread).cdf(level), by_chance * random_below)
        right = share * random_below
        if wrong <= false_discoveries * (wrong + right):
            return level
    return None


def random_tokens(tokens: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Those of ``tokens`` (column ``found``) that are as random as their encoding allows.

    The share of ordinary tokens among them is kept at ``false_discoveries``.
    Each different token counts once, however often it occurs.
    """
    kind = F.concat_ws(":", "encoding", F.floor(F.log2(F.length("found"))))
    rated = checkpointed(tested(tokens).withColumn("kind_of_token", kind))
    step = F.floor(F.col("level") * _BINS_PER_UNIT)
    bins = (rated.select("found", "kind_of_token", step.alias("step")).distinct().groupBy("kind_of_token", "step").count()).collect()
    cuts = {}
    for name in {b.kind_of_token for b in bins}:
        encoding, band = name.split(":")
        steps, counts = np.array([(b.step, b["count"]) for b in bins if b.kind_of_token == name], float).T
        cut = farthest_random((steps + 0.5) / _BINS_PER_UNIT, counts, len(ENCODINGS[encoding]), max(2 ** int(band), SHORTEST), false_discoveries)
        if cut is not None:
            cuts[name] = cut
    if not cuts:
        return rated.where(F.lit(False)).select(*tokens.columns)
    cut = F.try_element_at(F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]), F.col("kind_of_token"))
    return rated.where(F.col("level") <= cut).select(*tokens.columns)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document with a secret: ``doc`` and ``secrets``, a list of (start, order, kind, end) sorted by start and kind.

    ``docs`` has ``doc_id`` and ``text``; null and empty texts hold none.
    """
    found = checkpointed(spans(docs))
    added = random_tokens(found.where(F.col("kind") == "random"))
    order = reduce(lambda other, k: F.when(F.col("kind") == k[1], k[0]).otherwise(other), enumerate(PATTERNS), F.lit(None))
    return (found.where(F.col("kind").isin(*BASE)).union(added).groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("secrets")))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document of the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = find_secrets(docs)
    listed = F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (docs.select("doc_id", document_key().alias("doc")).join(found, "doc", "left").withColumn("secrets", listed)
            .select("doc_id", *[count(kind) for kind in BASE], F.sha2(written(base), 256).alias("base_sha256"),
                    written(F.col("secrets")).alias("spans")))
