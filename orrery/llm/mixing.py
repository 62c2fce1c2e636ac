"""Sampling a corpus to target shares of sources, languages and topics.

Iterative proportional fitting finds weights for which the tokens' shares by
source, by language and by topic all meet their targets while the corpus is
otherwise left as it is. Documents are then drawn with probabilities in
proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.random import uniform
from orrery.llm.token_store import Encoder
from orrery.runtime import Workspace

TOPICS = 6
#: The search for topics begins with the means of 2**HALVINGS groups of all documents and goes on for so many rounds over every document.
HALVINGS = 7
ROUNDS = 3
_BUCKETS = 1024
# Profiles hold whole numbers up to this, so that their sums don't depend on the order of the rows.
_WHOLE = 65535
# Profiles compared at once.
_CHUNK = 2048
MAX_SWEEPS = 12
TOLERANCE = 1e-3


def profile(text: str | None) -> np.ndarray:
    """Relative frequencies, as square roots, of hashed runs of three bytes; all zero for less than three."""
    b = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(_BUCKETS, np.uint16)
    keys = (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761) >> np.uint32(22)
    return np.rint(np.sqrt(np.bincount(keys, minlength=_BUCKETS) / len(keys)) * _WHOLE).astype(np.uint16)


def _nearest(x: np.ndarray, means: np.ndarray, lang: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre nearest to what each profile differs by from the mean of its language, a row of ``means``."""
    return (((centres * centres).sum(axis=1) + 2 * means @ centres.T)[lang] - 2 * x @ centres.T).argmin(axis=1)


def _judged(profiles: pa.Array, langs: pa.Array, means: dict[str, np.ndarray], centres: np.ndarray) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: the languages, each row's place among them, its profile and its topic."""
    coded = langs.fill_null("").dictionary_encode()
    names, lang = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    known = np.array([means.get(la, np.zeros(_BUCKETS)) for la in names])
    first = np.frombuffer(profiles.buffers()[1], np.int32)[profiles.offset] if len(profiles) else 0
    whole = np.frombuffer(profiles.buffers()[2], np.uint16, len(profiles) * _BUCKETS, int(first)) if len(profiles) else np.zeros(0, np.uint16)
    for at in range(0, len(profiles), _CHUNK):
        x = whole.reshape(-1, _BUCKETS)[at : at + _CHUNK].astype(float)
        some = lang[at : at + _CHUNK]
        yield names, some, x, _nearest(x, known, some, centres)


_SUMS = "lang string, topic int, n long, total binary"


def _sums(profiles: DataFrame, means: dict[str, np.ndarray], centres: np.ndarray) -> list[tuple[str, int, int, np.ndarray]]:
    """Each language's and nearest centre's number of documents and sum of profiles."""

    def table(found: dict[tuple[str, int], list]) -> dict[str, list]:
        return {
            "lang": [la for la, _ in found],
            "topic": pa.array([c for _, c in found], pa.int32()),
            "n": pa.array([n for n, _ in found.values()], pa.int64()),
            "total": pa.array([t.tobytes() for _, t in found.values()], pa.binary()),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], list] = {}
        for batch in batches:
            for names, lang, x, topic in _judged(batch["profile"], batch["lang"], means, centres):
                groups, sizes = np.unique(lang * len(centres) + topic, return_counts=True)
                totals = (groups[:, None] == lang * len(centres) + topic).astype(float) @ x
                for g, n, total in zip(groups.tolist(), sizes.tolist(), totals):
                    own = found.setdefault((names[g // len(centres)], g % len(centres)), [0, np.zeros(_BUCKETS)])
                    own[0] += n
                    own[1] += total
        if found:
            yield pa.record_batch(table(found))

    def merge(parts: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(t, float) for t in parts["total"].to_pylist()], axis=0)
        return pa.table(table({(parts["lang"][0].as_py(), parts["topic"][0].as_py()): [sum(parts["n"].to_pylist()), total]}))

    merged = profiles.select("lang", "profile").mapInArrow(run, _SUMS).groupBy("lang", "topic").applyInArrow(merge, _SUMS)
    return sorted(((r["lang"], r["topic"], r["n"], np.frombuffer(r["total"], float)) for r in merged.collect()), key=lambda r: r[:2])


def fit_topics(profiles: DataFrame, topics: int = TOPICS) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Each language's mean profile, and topic centres of what texts differ by within their language.

    ``profiles`` has one row (lang, profile) for every document. All of them count
    for the means and, in each of ROUNDS, for the centres. The centres start from
    groups of all documents, which differ in the halves of the profile that are above
    their language's mean.
    """
    counted = _sums(profiles, {}, np.zeros((1, _BUCKETS)))
    if not counted:
        return {}, np.zeros((1, _BUCKETS))
    means = {lang: total / n for lang, _, n, total in counted}
    halves = 2.0 * (np.arange(_BUCKETS) >> np.arange(HALVINGS)[:, None] & 1) - 1
    sides = 2.0 * (np.arange(1 << HALVINGS)[:, None] >> np.arange(HALVINGS) & 1) - 1
    # A group counts once here, so that many copies of one text don't draw the centres to it.
    x = np.stack([total / n - means[lang] for lang, _, n, total in _sums(profiles, means, sides @ halves)])
    centres = x[np.linspace(0, len(x) - 1, min(topics, len(x))).astype(int)]
    alike, no_mean = np.zeros(len(x), int), np.zeros((1, _BUCKETS))
    for _ in range(15):
        nearest = _nearest(x, no_mean, alike, centres)
        centres = np.stack([x[nearest == c].mean(axis=0) for c in np.unique(nearest)])
    for _ in range(ROUNDS):
        moved, size = np.zeros_like(centres), np.zeros(len(centres))
        for lang, topic, n, total in _sums(profiles, means, centres):
            moved[topic] += total - n * means[lang]
            size[topic] += n
        centres = moved[size > 0] / size[size > 0, None]
    return means, centres


def with_topics(docs: DataFrame, tokenizer_json: str, topics: int = TOPICS, workspace: Workspace | None = None) -> DataFrame:
    """``docs`` with the columns topic, from 0, and n_tokens, the tokenizer's ids in the whole text."""
    context = docs.sparkSession.sparkContext
    settings = context.broadcast(tokenizer_json)

    @F.pandas_udf("struct<n_tokens long, profile binary>")
    def read(text):
        import pandas as pd

        encode = Encoder.of(settings.value)
        return pd.DataFrame({"n_tokens": [len(encode(t or "")) // encode.width for t in text], "profile": [profile(t).tobytes() for t in text]})

    ws = workspace or Workspace(docs.sparkSession, "topics")
    rows = ws.persist(docs.withColumn("orrery_read", read(F.col("text").cast("string"))), "profiles")
    lang, seen = F.col("lang").cast("string"), F.col("orrery_read.profile")
    model = context.broadcast(fit_topics(rows.select(lang.alias("lang"), seen.alias("profile")), topics))

    @F.arrow_udf("int")
    def judge(profiles: pa.Array, langs: pa.Array) -> pa.Array:
        means, centres = model.value
        return pa.array([t for *_, topic in _judged(profiles, langs, means, centres) for t in topic.tolist()], pa.int32())

    return rows.withColumn("topic", judge(seen, lang)).withColumn("n_tokens", F.col("orrery_read.n_tokens")).drop("orrery_read")


def tempered_targets(cells: DataFrame, dimensions: list[str], power: float = 0.8) -> dict[str, DataFrame]:
    """(value, share) for each dimension: present token shares to a power below 1, which lifts small values."""
    out = {}
    for d in dimensions:
        sums = cells.groupBy(F.col(d).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("raised"))
        total = sums.agg(F.sum("raised")).first()[0] or 1.0
        out[d] = sums.select("value", (F.col("raised") / total).alias("share"))
    return out


def rake(cells: DataFrame, targets: dict[str, DataFrame], ws: Workspace) -> DataFrame:
    """``cells`` with a weight for which the weighted tokens meet every dimension's target shares.

    ``cells`` has one row for each combination of values and its tokens;
    ``targets`` has for each dimension a table (value, share). Sweeps stop when
    no weight moves by more than TOLERANCE of itself, or after MAX_SWEEPS. Values
    without a target get weight 0. Targets that contradict each other can't all
    be met; the last dimension's then are. Null is a value like any other.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    state = cells.withColumn("weight", F.lit(1.0))
    for d, wanted in targets.items():
        wanted = wanted.select(F.col("value").alias("wanted_value"), (F.col("share").cast("double") * total).alias(f"wanted_{d}"))
        state = state.join(wanted, F.col(d).eqNullSafe(F.col("wanted_value")), "left").drop("wanted_value")
    state = ws.persist(state.na.fill(0.0, [f"wanted_{d}" for d in targets]), "cells")
    for _ in range(MAX_SWEEPS):
        moved = state.withColumn("before", F.col("weight"))
        for d in targets:
            own = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(d))
            moved = moved.withColumn("weight", F.when(own > 0, F.col("weight") * F.col(f"wanted_{d}") / own).otherwise(F.lit(0.0)))
        moved = ws.persist(moved, "sweep")
        change = moved.where("before > 0").agg(F.max(F.abs(F.col("weight") / F.col("before") - 1))).first()[0]
        state = moved.drop("before")
        if change is None or change <= TOLERANCE:
            break
    return state.select(*cells.columns, "weight")


def with_probabilities(weighted: DataFrame, keep: float) -> DataFrame:
    """Adds probability: min(1, c * weight), with c such that ``keep`` of all tokens are expected to stay.

    Where weights are so uneven that some reach 1, the others take up the rest.
    """
    total = float(weighted.agg(F.sum("tokens")).first()[0] or 0)
    c = keep
    for _ in range(20):
        full = F.col("weight") * c >= 1
        certain, open_ = weighted.agg(
            F.coalesce(F.sum(F.when(full, F.col("tokens"))), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("tokens") * F.col("weight"))), F.lit(0.0))
        ).first()
        if not open_ or abs((new := max(c, (keep * total - certain) / open_)) - c) <= 1e-9 * c:
            break
        c = new
    return weighted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * c))


def mix(
    docs: DataFrame,
    tokenizer_json: str,
    targets: dict[str, DataFrame] | None = None,
    keep: float = 0.8,
    seed: int = 11,
    workspace: Workspace | None = None,
) -> DataFrame:
    """``docs`` with topic, n_tokens, mix_weight, mix_probability and mix_selected for every row.

    ``docs`` needs doc_id, text, lang and source. Tokens are the
    tokenizer's ids. Without ``targets`` the present shares by topic, language and source are
    tempered. The draw hashes the id, so a repeated id is drawn or left as one
    and a rerun draws the same; a null id counts as one id. Empty texts
    carry no tokens and keep their cell's probability. Columns of ``docs`` with
    the new names are replaced.
    """
    ws = workspace or Workspace(docs.sparkSession, "mixing")
    dimensions = ["topic", "lang", "source"]
    rows = with_topics(docs, tokenizer_json, workspace=ws)
    cells = ws.persist(rows.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens")), "counts")
    weighted = rake(cells, targets or tempered_targets(cells, dimensions), ws)
    drawn = ws.persist(with_probabilities(weighted, keep).select(*[F.col(d).alias(f"orrery_{d}") for d in dimensions], "weight", "probability"), "probabilities")
    same = F.lit(True)
    for d in dimensions:
        same = same & F.col(d).eqNullSafe(F.col(f"orrery_{d}"))
    own = [c for c in rows.columns if c not in ("mix_weight", "mix_probability", "mix_selected")]
    chosen = uniform(seed, F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) < F.col("mix_probability")
    return (
        rows.select(*own)
        .join(drawn.withColumnsRenamed({"weight": "mix_weight", "probability": "mix_probability"}), same, "left")
        .select(*own, "mix_weight", "mix_probability", chosen.alias("mix_selected"))
    )
