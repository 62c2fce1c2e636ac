"""Fingerprints by their laws and their votes, and the search against comparing all pairs."""

import random

import pytest

from orrery.llm import fingerprints as fp


def whole(high: int, low: int) -> int:
    return (high & (1 << 64) - 1) << 64 | low & (1 << 64) - 1


def test_votes_follow_terms_and_their_counts(spark):
    texts = [(1, "a B\tc a b c a b"), (2, "a b"), (3, "A  b")]
    found = {r.i: whole(r.high, r.low) for r in fp.fingerprints(spark.createDataFrame(texts, "i int, t string"), ["i"], "t").collect()}
    # Occurrences of each pair, counted by hand; the last word stands alone.
    terms = [("a", "b", 3), ("b", "c", 2), ("c", "a", 2), ("b", None, 1)]
    rows = spark.createDataFrame(terms, "a string, b string, n int").selectExpr(
        "xxhash64(xxhash64(a, b), 1) as high", "xxhash64(xxhash64(a, b), 0) as low", "floor(8 + 8 * ln(n)) as weight"
    ).collect()
    total = sum(r.weight for r in rows)
    want = sum(1 << n for n in range(128) if 2 * sum(r.weight for r in rows if whole(r.high, r.low) >> n & 1) > total)
    assert found[1] == want
    assert found[2] == found[3] != found[1]


def test_edits_stay_near_and_other_texts_do_not(spark):
    draw = random.Random(3)
    words = [f"word{i}" for i in range(2000)]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(40)]
    rows = [(i, 0, t) for i, t in enumerate(texts)] + [(i, 1, t[: len(t) * 2 // 3] + texts[i - 1][: len(t) // 3]) for i, t in enumerate(texts)]
    found = {(r.i, r.edited): whole(r.high, r.low) for r in fp.fingerprints(spark.createDataFrame(rows, "i int, edited int, text string"), ["i", "edited"]).collect()}
    near = [(found[i, 0] ^ found[i, 1]).bit_count() for i in range(40)]
    far = [(found[i, 0] ^ found[(i - 1) % 40, 0]).bit_count() for i in range(40)]
    assert max(near) < min(far)


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, "", 6), (None, "one", 5), (2, " ", 5), (3, "x y " * 60_000, 5), (4, "x y " * 60_000, 5), (4, "x y " * 60_000, 5)]
    docs = spark.createDataFrame(rows, "high int, text string, weight int")
    found = {(r[0], r.weight): (r[2], r[3]) for r in fp.fingerprints(docs, ["high", "weight"]).collect()}
    assert set(found) == {(1, 5), (1, 6), (None, 5), (2, 5), (3, 5), (4, 5)}
    assert found[1, 5] == found[1, 6] and found[3, 5] == found[4, 5] != found[1, 5]
    assert fp.fingerprints(docs.limit(0), ["weight"]).count() == 0


@pytest.mark.parametrize(("radius", "front"), [(0, 1), (3, 1), (3, 2), (6, 2)])
def test_search_finds_every_near_fingerprint(spark, radius, front):
    draw = random.Random(radius + front)
    values = {0, (1 << 128) - 1}
    for _ in range(15):
        centre = draw.getrandbits(128)
        for _ in range(draw.choice([1, 4, 20])):
            near = centre
            for _ in range(draw.randint(0, radius + 2)):
                near ^= 1 << draw.randrange(128)
            values.add(near)
    signed = lambda v: tuple(x - (1 << 64) if x >> 63 else x for x in (v >> 64, v & (1 << 64) - 1))
    index = spark.createDataFrame([signed(v) for v in values] * 2 + [(None, 1)], "high long, low long")
    asked = sorted(values)[::3]
    found = fp.within(spark.createDataFrame([signed(v) for v in asked], "high long, low long"), index, radius, front).collect()
    want = {(a, b, (a ^ b).bit_count()) for a in asked for b in values if (a ^ b).bit_count() <= radius}
    assert len(found) == len(want)
    assert {(whole(r[0], r[1]), whole(r[2], r[3]), r.distance) for r in found} == want
