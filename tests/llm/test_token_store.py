"""Token stores against plain encoding with the tokenizer."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orrery.llm import token_store
from orrery.llm.queries import tokenizer_settings

TEXTS = {
    5: "Hello there, don't stop.\nNew  line\t\ttabs \n\n end ",
    1: None,
    2: "",
    9: "é日本語 naïve café's 123abc!!! <|endoftext|> tail",
    3: "word*** " * 3000,
    4: "a\x1cb\x85c d   e",
}


@pytest.fixture(scope="module")
def settings():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def plain(settings, text):
    return [*Tokenizer.from_str(settings).encode(text or "", add_special_tokens=False).ids, 0]


def test_round_trip_and_single_documents(spark, tmp_path, settings):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, start string").repartition(3)
    path = str(tmp_path / "store")
    token_store.write_tokens(docs, path, settings)
    rows = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    start = 0
    for i in sorted(TEXTS):
        want = plain(settings, TEXTS[i])
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert (rows[i].start, rows[i].n_tokens) == (start, len(want))
        start += len(want)
    (one,) = token_store.read_tokens(spark, path, [9]).collect()
    assert one == rows[9]


def test_any_text_encodes_as_the_tokenizer_does(settings):
    encode, tokenizer, draw = token_store.Encoder(settings), Tokenizer.from_str(settings), random.Random(1)
    # Made-up texts of letters from several scripts, signs and white space.
    for _ in range(5000):
        text = "".join(draw.choices("aZéß×÷ªµſƷɐжщ中 . ,'!-sTİǅʰ\n\t9½", k=draw.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_null_and_repeated_ids_stay(spark, tmp_path, settings):
    docs = spark.createDataFrame([(None, "a"), (7, "b"), (7, "b"), (7, "c")], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "s"), settings)
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "s")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 7, 7, 7] and [r.start for r in rows] == [0, 2, 4, 6]


def test_empty_table(spark, tmp_path, settings):
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "s"), settings)
    assert token_store.read_tokens(spark, str(tmp_path / "s")).count() == 0


def test_dictionary_is_trained_and_checked(spark, tmp_path, settings):
    words = "river stone market window garden letter".split()
    docs = spark.createDataFrame([(i, " ".join(words[(i * k) % 6] for k in range(1, 60))) for i in range(400)], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "s"), settings)
    about = spark.read.parquet(str(tmp_path / "s/dictionary")).first()
    assert len(about.content) > 0
    assert {r.dictionary_hash for r in spark.read.parquet(str(tmp_path / "s/blocks")).collect()} == {about.hash}


def test_memory_of_pieces_is_bounded(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_BYTES", 20_000)
    encode = token_store.Encoder(tokenizer_settings())
    for i in range(300):
        text = f"東京{i}" * 500 + f" word{i} wörd{i}, plain " + "z" * i
        assert encode(text) == encode.serialize(encode.tokenizer.encode(text, add_special_tokens=False).ids)
        assert sum(map(len, encode.chunks)) < 20_000
