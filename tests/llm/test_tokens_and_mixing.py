import math
import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from stratalake.llm import mixing, sentencepieces, token_counts, vector_dedup


@pytest.fixture(scope="module")
def model():
    return token_counts.read_model(os.environ["TOKENIZER_DIR"])


def test_counts_equal_the_library(spark, docs, model, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 100)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(spark, docs, model).collect()}
    assert got == {r["doc_id"]: (len((r["text"] or "").encode()), len(library.encode(r["text"] or ""))) for r in docs.collect()}


@pytest.mark.parametrize("text", ["ab  cd\né " * 300, "x" * 900 + " y" * 20 + "é" * 900, " " * 500 + "a" + " " * 500, "no_spaces_at_all" * 100])
def test_spliced_chunks_count_like_one_piece(model, text):
    library = token_counts.load_model(model)
    for chunk, overlap in ((64, 4), (200, 32)):
        assert token_counts.spliced_count(text, lambda part: token_counts.token_starts(library, part), chunk, overlap) == len(library.encode(text))


def test_pieces_give_the_text_back(spark, docs, model):
    codec = sentencepieces.codec_from_model(model)
    rows = {r["doc_id"]: r for r in sentencepieces.encode_texts(spark, docs, codec).collect()}
    assert rows[4]["piece_ids"] == rows[5]["piece_ids"] == []
    assert {i for i, r in rows.items() if not r["restored"]} == {12}      # holds the space marker itself


def test_spelling_is_the_best_of_all():
    pieces = [("▁", 0, -2.0), ("a", 1, -1.5), ("b", 2, -1.0), ("ab", 3, -2.2), ("▁a", 4, -2.5), ("ba", 5, -1.1), ("▁ab", 6, -4.4)]
    codec = sentencepieces.PieceCodec(pieces, range(100, 356))
    scores = {text: score for text, _, score in pieces}

    def best(text):
        return 0.0 if not text else max((scores[text[:n]] + best(text[n:]) for n in range(1, 4) if text[:n] in scores), default=-math.inf)

    score_of = {i: score for _, i, score in pieces}
    for text in ("a", "abba", "babab", "aabb abab  ba"):
        ids = codec.encode_all([text])[0].tolist()
        assert sum(score_of[i] for i in ids) == pytest.approx(best("▁" + text.replace(" ", "▁")))
        assert codec.decode(ids) == text
    assert codec.encode_all(["é"])[0].tolist() == [0, 100 + 0xC3, 100 + 0xA9]


def test_mix_reaches_its_targets(spark):
    rows = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.when(F.col("id") % 7 < 5, "en").alias("lang"), F.lit(1).alias("topic"))
    mixed = mixing.mix(rows, {"lang": {"en": 0.5}}, budget=0.3)
    assert mixed.where("sampled and doc.lang is null").count() == 0
    mixed = mixing.mix(rows, {"source": {"big": 0.6, **{f"s{i}": 0.08 for i in range(5)}}}, budget=0.4)
    drawn = {r["source"]: r["count"] for r in mixed.where("sampled").groupBy("doc.source").count().collect()}
    assert sum(drawn.values()) == pytest.approx(8000, rel=0.05) and drawn["big"] == pytest.approx(4800, rel=0.06)


@pytest.mark.parametrize("few", [True, False])
def test_raked_weights_equal_a_table_raked_in_numpy(spark, few):
    have = np.random.default_rng(8).integers(500, 2000, size=(3, 4, 2)).astype(float)
    shares = [[0.5, 0.3, 0.2], [0.1, 0.2, 0.3, 0.4], [0.45, 0.55]]
    table, budget = have * 0.3, have.sum() * 0.3
    for _ in range(60):
        for axis, share in enumerate(shares):
            rest = tuple(a for a in range(3) if a != axis)
            table = np.minimum(table * np.expand_dims(np.array(share) * budget / table.sum(axis=rest), rest), have)
    cells = spark.createDataFrame([(*(f"={i}" for i in place), int(n)) for place, n in np.ndenumerate(have)], "source string, lang string, topic string, tokens long")
    targets = {dim: {str(i): s for i, s in enumerate(share)} for dim, share in zip(mixing.DIMENSIONS, shares)}
    rows = mixing.rake(cells, targets, budget=0.3, few=few, tolerance=1e-5).collect()
    got = {tuple(int(r[d][1:]) for d in mixing.DIMENSIONS): r["weight"] for r in rows}
    assert got == pytest.approx({place: n for place, n in np.ndenumerate(table)}, rel=1e-3)
    assert max(r["missed"] for r in rows) < 1e-3


def test_targets_out_of_reach_are_reported(spark):
    """Half of the tokens are wanted from a source that holds a tenth of them."""
    cells = spark.createDataFrame([("=a", "=en", "=t", 100), ("=b", "=en", "=t", 900)], "source string, lang string, topic string, tokens long")
    missed = {r["source"]: r["missed"] for r in mixing.rake(cells, {"source": {"a": 0.5, "b": 0.5}}, budget=0.8).collect()}
    assert missed["=a"] == pytest.approx(0.75)


def test_mix_takes_odd_rows(spark, docs):
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 20)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:40] + 0.1 * rng.normal(size=(40, 16)), np.repeat(base[:1], 50, axis=0) * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 16), (502, [math.nan] * 16), (503, [None] * 16), (504, rows[3][1])]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows + odd[-1:]}
    cosines = {i: {j for j in units if i != j and units[i] @ units[j] >= 0.9} for i in units}
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    found, wanted = (sum(n) for n in ([r["n_links"] for r in got.values()], [len(v) for v in cosines.values()]))
    assert 0.9 * wanted <= found <= wanted
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (500, 501, 502, 503))
    assert got[504]["component_id"] == 3 and not got[504]["kept"]


def test_vectors_linked_through_others_share_a_component(spark):
    """Made-up directions in a plane, 20 degrees apart, whose ids are shuffled along each chain."""
    rng = np.random.default_rng(5)
    units = {}
    for chain in range(30):
        plane = np.linalg.qr(rng.normal(size=(64, 2)))[0]
        for place, vec_id in enumerate(rng.permutation(6)):
            turn = math.radians(20 * place)
            units[10 * chain + int(vec_id)] = plane @ [math.cos(turn), math.sin(turn)]
    ids = sorted(units)
    linked = np.array([units[i] for i in ids]) @ np.array([units[i] for i in ids]).T >= 0.9
    wanted = np.array(ids)
    while (smaller := np.where(linked, wanted, wanted.max()).min(axis=1)).tolist() != wanted.tolist():
        wanted = smaller
    frame = spark.createDataFrame([(i, units[i].tolist()) for i in ids], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["component_id"], r["kept"]) for r in vector_dedup.link_vectors(spark, frame, key_bits=1, recall=0.999999).collect()}
    assert got == {i: (c, i == c) for i, c in zip(ids, wanted.tolist())}


def test_keys_grow_with_the_table_so_that_buckets_do_not():
    for rows in (10**6, 10**8, 10**10):
        assert vector_dedup.BUCKET / 2 <= rows / 2 ** vector_dedup.key_length(rows) <= vector_dedup.BUCKET
    assert vector_dedup.key_length(0) == vector_dedup.key_length(1000) == vector_dedup.KEY_BITS
