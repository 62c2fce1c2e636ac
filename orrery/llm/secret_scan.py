"""Secrets in texts, found with Spark expressions alone.

Three kinds have patterns of their own: assigned credentials, access key ids
and long hexadecimal runs. Any other long token that mixes letters and digits
goes through a battery of randomness tests for the encoding it seems to have.
Keys are random and pass; identifiers, slugs and file names do not. The tests'
rejections are held to a false-discovery rate among tokens of similar length,
since short tokens prove little and would otherwise be judged like long ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns of the fixed kinds in the order in which they are listed, and their least lengths.
_KINDS = {"assign": (_ASSIGN, 12), "access": (r"AKIA[A-Z0-9]{14,}", 18), "hex": (r"[0-9a-f]{16,}", 16)}
#: Long tokens with at least one letter and one digit.
_TOKEN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])"
)
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings by alphabet, the smallest fitting one is taken.
_ALPHABETS = [
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", _UPPER + "234567"),
    ("^[0-9a-z]+$", _DIGITS + _LOWER),
    ("^[0-9A-Z]+$", _DIGITS + _UPPER),
    ("^[0-9A-Za-z]+$", _DIGITS + _UPPER + _LOWER),
    ("^[0-9A-Za-z+/]+$", _DIGITS + _UPPER + _LOWER + "+/"),
    ("^[0-9A-Za-z_-]+$", _DIGITS + _UPPER + _LOWER + "_-"),
]
#: Share of truly random tokens among those dismissed.
FALSE_DISCOVERY_RATE = 0.05
_SPANS = "array<struct<kind:string,start:int,end:int>>"
_FOUND = "array<struct<start:int,end:int,match:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    Each piece of the text up to and including a match is extracted, so places
    are running totals of piece lengths.
    """
    cut = F.lit(rf"(?s).*?(?:({pattern})|\z)")
    pieces = F.arrays_zip(F.regexp_extract_all(text, cut, F.lit(0)).alias("piece"), F.regexp_extract_all(text, cut, F.lit(1)).alias("match"))

    def add(state: Column, x: Column) -> Column:
        end = state["at"] + F.length(x["piece"])
        found = F.struct((end - F.length(x["match"])).alias("start"), end.alias("end"), x["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(x["match"] == "", state["found"]).otherwise(F.concat(state["found"], F.array(found))).alias("found"))

    empty = F.array().cast(_FOUND)
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda s: s["found"])).otherwise(empty)


def _labelled(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).cast(_SPANS)


def fixed_spans(text: Column) -> Column:
    """Spans of the kinds with patterns of their own, by start and then in the order of the kinds."""
    spans = []
    for kind, (pattern, least) in _KINDS.items():
        found = _matches(text, pattern)
        if kind == "assign":
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], _ASSIGN, 1)) >= least)
        spans.append(_labelled(found, kind))
    return _ordered(F.concat(*spans))


def _ordered(spans: Column) -> Column:
    place = {k: i for i, k in enumerate([*_KINDS, "random"])}
    rank = lambda s: F.coalesce(*[F.when(s["kind"] == k, F.lit(i)) for k, i in place.items()])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).cast(_SPANS)


def evidence_against_randomness(token: Column) -> Column:
    """Minus ten times the decimal logarithm of a token's p-value under independent uniform characters.

    Three statistics have mean 0 and variance 1 for a random token: the
    chi-squared statistic over the alphabet, the number of runs of characters
    in its lower and upper half, and the correlation of neighbouring characters'
    places. Their squares add up to at most a chi-squared variable with four
    degrees of freedom, whose tail has a closed form.
    """
    body = F.regexp_replace(token, "=+$", "")
    alphabet = F.coalesce(*[F.when(body.rlike(p), F.lit(a)) for p, a in _ALPHABETS], F.lit(_DIGITS + _UPPER + _LOWER + "+/_-"))
    n, k = F.length(body).cast("double"), F.length(alphabet).cast("double")
    letters = F.filter(F.split(body, ""), lambda c: c != "")
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0))
    )
    uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    places = F.transform(letters, lambda c: F.position(c, alphabet).cast("double"))
    following = F.slice(places, F.lit(2), F.size(places) - 1)
    before = F.slice(places, F.lit(1), F.size(places) - 1)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    changes = total(F.zip_with(before, following, lambda a, b: F.when((a > k / 2) != (b > k / 2), 1.0).otherwise(0.0)))
    runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
    middle = (k + 1) / 2
    serial = total(F.zip_with(before, following, lambda a, b: (a - middle) * (b - middle))) / ((k * k - 1) / 12 * F.sqrt(n - 1))
    s = F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + runs * runs + serial * serial
    return F.lit(10 / math.log(10)) * (s / 2 - F.log1p(s / 2))


def _band(length: Column) -> Column:
    """Tokens are judged among those of similar length: bands of eight characters, one for all from 128 on."""
    return F.least(F.floor(length / 8), F.lit(16)).cast("int")


def dismissal_levels(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Evidence from which a token is dismissed as not random, for each band of lengths.

    Benjamini and Hochberg's procedure over the tokens of all documents. The
    evidence is counted in whole units, so at most 17 x 301 counts leave Spark.
    """
    text = F.col("text").cast("string")
    tokens = docs.where(text.rlike(_TOKEN)).select(F.explode(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))).alias("token"))
    counts = (
        tokens.select(_band(F.length("token")).alias("band"), F.least(F.floor(evidence_against_randomness(F.col("token"))), F.lit(300)).cast("int").alias("unit"))
        .groupBy("band", "unit")
        .count()
        .collect()
    )
    levels = {}
    for band in {r["band"] for r in counts}:
        own = sorted(((r["unit"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        tokens_in_band, above = sum(c for _, c in own), 0
        for unit, count in own:
            above += count
            if 10 ** (-unit / 10) <= rate * above / tokens_in_band:
                levels[band] = unit
    return levels


def all_spans(text: Column, levels: dict[int, int]) -> Column:
    """The fixed kinds' spans and those of other random tokens that no fixed span touches."""
    fixed = fixed_spans(text)

    def passes(m: Column) -> Column:
        band = _band(F.length(m["match"]))
        limit = F.coalesce(*[F.when(band == b, F.lit(float(u))) for b, u in sorted(levels.items())], F.lit(math.inf))
        return evidence_against_randomness(m["match"]) < limit

    tokens = F.filter(_matches(text, _TOKEN), passes)
    apart = F.filter(tokens, lambda m: ~F.exists(fixed, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    return _ordered(F.concat(fixed, _labelled(apart, "random")))


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns and the column secret_spans: kind, start and end of every secret.

    Places count code points from 0, the end excluded. Every row is kept; a null
    or empty text has no secrets. A column of ``docs`` named secret_spans is
    replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("secret_spans", all_spans(text, dismissal_levels(docs)))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by ``mask``; overlapping spans give one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(
            s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["out"], between, F.lit(mask)).alias("out"))
        ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out")))

    return F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret masked, rows and columns unchanged otherwise; n_chars follows the text if there is one."""
    found = scan(docs)
    hit = F.size("secret_spans") > 0
    out = found.withColumn("text", F.when(hit, redact(F.col("text").cast("string"), F.col("secret_spans"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(hit, F.length("text").cast(dict(docs.dtypes)["n_chars"])).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
