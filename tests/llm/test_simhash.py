"""Near duplicates against comparing all pairs of fingerprints."""

import random

import numpy as np
import pytest

from orrery.llm import simhash


def closed(values: list[int], distance: int) -> list[int]:
    """Smallest position reachable from each value over pairs within the distance."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_fingerprint_votes():
    import xxhash

    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c a", "c a b", "a b c")]
    want = sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) > 2)
    assert simhash.fingerprint("A b\tC\n a  b c") == want
    assert simhash.fingerprint("Ä b") == xxhash.xxh64_intdigest("Ä b".encode(), 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
@pytest.mark.parametrize("slice_rows", [8, 2048])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, distance, slice_rows):
    monkeypatch.setattr(simhash, "SLICE", slice_rows)
    draw = random.Random(distance)
    values = {0}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(draw.choice([1, 3, 25])):
            near = centre
            for _ in range(draw.randint(0, distance + 2)):
                near ^= 1 << draw.randrange(64)
            values.add(near)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "bits long"), distance).collect()
    place = {v: i for i, v in enumerate(signed)}
    label = list(range(len(values)))
    for _ in values:
        for r in links:
            a, b = place[r.src], place[r.dst]
            label[a] = label[b] = min(label[a], label[b])
    assert label == closed(values, distance)


def test_components_and_kept_rows(spark):
    long = " ".join(f"w{i % 97} v{i % 89}" for i in range(3000))
    rows = [(4, long, "x"), (2, long + " end", "y"), (9, "other words here now", "x"), (9, "other words here now", "x"), (9, "quite another text", None)]
    rows += [(7, None, "x"), (8, "", "x"), (None, "no id at all", "x"), (None, long, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = {(r.doc_id, r.text_hash, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(i, c) for i, _, c in found} == {(4, 2), (2, 2), (9, 9), (7, 7), (8, 7), (None, None), (None, 2)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in kept.collect()}
    assert texts == {(2, long + " end"), (9, "other words here now"), (9, "quite another text"), (7, None), (None, "no id at all")}
    assert kept.count() == 5


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
