import collections
import hashlib

import pytest

from stratalake.llm import token_alignment
from stratalake.llm.token_counts import read_model


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.TokenAligner(read_model(name=token_alignment.BYTE_LEVEL_FILE), read_model(name=token_alignment.PIECE_FILE))


#: Made-up texts whose characters both vocabularies split into bytes, or which a tokenizer changes.
TEXTS = [None, "", " ", "a", "The quick brown fox's 12345 jumps\n\n  over", "naïve café — “quoted” 日本語のテキスト", "𓀀𓀁 𝔘𝔫𝔦 🏳️‍🌈 👩‍👩‍👧", "under▁score",
         "<|endoftext|> <s> </s> <0x41>", "\t\x00\x01 tab\r\n", "é" * 3000, "word " * 30_000, "  two", "é ﬁ ①  x​"]


def token_bytes(aligner, text):
    """(id, bytes) of both encodings, by decoding each id alone; None where they do not spell the text."""
    if not text:
        return None
    data = b" " + text.encode()
    left = aligner.tokenizer.encode(" " + text, add_special_tokens=False).ids
    right = aligner.processor.encode(text)
    sides = [[(i, aligner.left_bytes[i]) for i in left], [(i, aligner.right_bytes[i]) for i in right]]
    return sides if all(b"".join(t for _, t in side) == data for side in sides) else None


def plain_groups(sides):
    """Groups by walking both token lists at once."""
    left, right = (list(side) for side in sides)
    groups, a, b, ends = [], [], [], [0, 0]
    while left or right:
        side = 0 if ends[0] <= ends[1] and left else 1
        token, data = (left, right)[side].pop(0)
        (a, b)[side].append(token)
        ends[side] += len(data)
        if ends[0] == ends[1]:
            groups.append((a, b))
            a, b = [], []
    return groups


def test_groups_are_those_of_a_walk_over_bytes(aligner):
    for text, found in zip(TEXTS, aligner.align(TEXTS), strict=True):
        sides = token_bytes(aligner, text)
        assert (found is None) == (sides is None), text
        if found:
            assert found.groups() == plain_groups(sides), text[:50]
            assert found.left_ends.tolist()[-1] == found.right_ends.tolist()[-1] == len(text.encode()) + 1
    assert token_bytes(aligner, "under▁score") is None


def test_links_are_rated_over_the_whole_corpus(spark, aligner):
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, link_a string").repartition(3)
    aligned = token_alignment.align_texts(spark, docs, read_model(name=token_alignment.BYTE_LEVEL_FILE), read_model(name=token_alignment.PIECE_FILE))
    found = {r["doc_id"]: r for r in token_alignment.rate_links(spark, aligned, token_alignment.count_links(aligned)).collect()}
    groups = {i: plain_groups(sides) if (sides := token_bytes(aligner, t)) else [] for i, t, *_ in rows}
    counts = collections.Counter((a[-1], b[-1]) for each in groups.values() for a, b in each)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, each in groups.items():
        links = [counts[a[-1], b[-1]] for a, b in each]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in each)
        row = found.pop(i)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in each), sum(len(b) for _, b in each), len(each))
        assert (row["n_links"], row["count_sum"], row["n_best"]) == (len(links), sum(links), sum(counts[a[-1], b[-1]] == highest[b[-1]] for a, b in each))
        assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if each else "")
    assert not found
    empty = aligned.limit(0)
    assert token_alignment.rate_links(spark, empty, token_alignment.count_links(empty)).count() == 0
