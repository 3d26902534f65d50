import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratalake.llm import exact_dedup, ngram_join, suffix_dedup


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_copies(rows):
    first, size = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        first.setdefault(normal(text), doc_id)
        size[normal(text)] = size.get(normal(text), 0) + 1
    return {i: (first[normal(t)], size[normal(t)], first[normal(t)] == i, hashlib.sha256(normal(t).encode()).hexdigest()) for i, t in rows}


def labels_of(frame):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in frame.collect()}


def test_copies_are_labelled_like_a_plain_grouping(spark, docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert labels_of(exact_dedup.label_copies(spark, docs)) == expected_copies(rows)


def test_equal_digests_of_different_texts_stay_apart(spark, docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    weak = lambda body: F.encode((F.length(body) % 2).cast("string"), "UTF-8")
    assert labels_of(exact_dedup.label_copies(spark, docs, digest=weak)) == expected_copies(rows)


def test_a_large_group_of_copies_next_to_single_texts(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.concat(F.lit("t"), "id")).alias("text"))
    kept = exact_dedup.drop_copies(spark, rows.repartition(7))
    assert kept.count() == 2001 and kept.where("text = 'same'").first()["doc_id"] == 0


def test_one_row_of_each_text_stays_where_ids_repeat(spark):
    rows = [(1, "a"), (1, "a"), (1, " b"), (0, " b"), (2, "c"), (3, "c"), (None, "d"), (None, "d"), (None, "a")]
    kept = exact_dedup.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(" b", 0), ("a", 1), ("c", 2), ("d", None)]


def test_an_empty_table_has_no_copies(spark, docs):
    assert exact_dedup.label_copies(spark, docs.limit(0)).count() == 0


def shingles(text, size=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def groups_of(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def near_copies():
    """Made-up texts: chains of small edits, families around a hub, and unrelated texts."""
    rng = np.random.default_rng(1)
    rows = []
    for family in range(4):
        base = [f"f{family}w{i}" for i in range(120)]
        for member in range(12):
            words = list(base)
            for place in rng.choice(120, int(rng.integers(0, 5)), replace=False):
                words[place] = f"x{rng.integers(1000)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(100 + i, " ".join(f"u{i}w{j}" for j in range(int(rng.integers(1, 30))))) for i in range(20)]
    return rows


def test_similar_texts_match_all_pairs_compared(spark, docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert groups_of(ngram_join.group_similar(spark, docs)) == expected_groups(rows)


def test_groups_beyond_the_direct_size_link_the_same_texts(spark, monkeypatch):
    rows = near_copies()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    wanted = expected_groups(rows)
    monkeypatch.setattr(ngram_join, "DIRECT_GROUP", 2)
    monkeypatch.setattr(ngram_join, "FAMILY_BLOCK", 5)
    monkeypatch.setattr(ngram_join, "OUTLINE_BLOCK", 7)
    assert groups_of(ngram_join.group_similar(spark, frame)) == wanted


def test_the_corpus_drops_texts_that_share_four_fifths_of_their_runs_of_five_words(spark):
    """Made-up texts: one word of 50 changed leaves 41 of 51 runs shared, one of 40 leaves 31 of 41."""
    rows = []
    for size in (50, 40):
        words = [f"s{size}w{i}" for i in range(size)]
        rows += [(size, " ".join(words)), (size + 1, " ".join(words[:20] + ["other"] + words[21:]))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [40, 41, 50]


def test_outlines_rule_out_no_similar_sets():
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 3, 60, 64, 65, 130, 1000, 1030):
        base = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        sets += [base, base[:max(1, int(size * 0.86))], np.append(base, rng.integers(0, 1 << 63, size // 7, dtype=np.uint64)),
                 rng.integers(0, 1 << 63, size, dtype=np.uint64)]
    drawn, sizes = [ngram_join.outline(s) for s in sets], np.array([len(s) for s in sets])
    found = {(i, j) for i, some in ngram_join.possible_partners(drawn, sizes, drawn, sizes, 85) for j in some}
    both = [(i, j) for i in range(len(sets)) for j in range(len(sets))]
    beside = ngram_join.possible_pairs([drawn[i] for i, _ in both], sizes[[i for i, _ in both]], [drawn[j] for _, j in both], sizes[[j for _, j in both]], 85)
    assert found == {pair for pair, possible in zip(both, beside) if possible}
    linked = {(i, j) for i, j in both if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}
    assert len(linked) > len(sets) and linked <= found and (20, 23) not in found


def expected_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        runs = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, run in enumerate(runs):
            if run in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(runs)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept)
    return out


def repeats_of(frame):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"], bytes(r["kept"])) for r in frame.collect()}


def passages():
    """Made-up texts that share passages of several lengths."""
    rng = np.random.default_rng(2)
    letters = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = [letters(n) for n in (49, 50, 51, 90, 400)]
    rows = [(i, letters(int(rng.integers(0, 200))) + shared[i % 5] + letters(int(rng.integers(0, 900))) + shared[(i * 3) % 5][:70]) for i in range(40)]
    rows += [(50, None), (51, ""), (52, rows[4][1]), (53, "a" * 700), (54, "a" * 60), (55, "b" * 49)]
    return rows


def test_removed_passages_match_every_run_compared(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE", 300)
    rows = passages()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert repeats_of(suffix_dedup.remove_repeats(spark, frame)) == expected_repeats(rows)


def test_a_kept_index_finds_passages_of_earlier_calls(spark, scratch):
    rows = passages()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = expected_repeats(rows)
    calls = [(0, 15), (15, 30), (30, 60), (30, 60)]         # the last is repeated, as after a stop
    for low, high in calls:
        new, earlier = frame.where(f"doc_id >= {low} and doc_id < {high}"), frame.where(f"doc_id < {low}")
        found = repeats_of(suffix_dedup.remove_repeats(spark, new, batches=1, index=f"{scratch}/passages", earlier=earlier if low else None))
        assert found == {i: row for i, row in expected.items() if low <= i < high}
        if low == 0:
            with pytest.raises(ValueError, match="earlier"):
                suffix_dedup.remove_repeats(spark, new, index=f"{scratch}/passages")
    levels, _ = suffix_dedup.kept_levels(spark, f"{scratch}/passages")
    assert sorted(levels) == [4]
