"""Remove passages that an earlier document holds already, found with suffix arrays.

The index is a logarithmic family of sorted suffix lists.  Documents come in batches, in
the order of their ids.  A batch's suffixes are sorted and merge-scanned against every
level, and lists of equal size are merged into one of twice the size, so n batches leave
about log2(n) lists.  The lists can be kept in a folder, where later calls go on with them.

Suffixes are indexed at sampled places only: in every run of PASSAGE bytes, the place of
the GRAM bytes with the least hash.  Equal passages have equal sampled places, so none is
missed.  Suffixes are ordered by the fingerprint of their first GRAM bytes, then by that
of all text a passage around them can reach.  Where this reach occurred earlier as a
whole, all of it is a repeat.  Where only the first bytes did, a passage may begin or end
there, and its single runs of PASSAGE bytes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratalake.llm.scratch import Stored, store, store_parts
from stratalake.llm.wordhash import mix64
from stratalake.session import read_input, ship_package
from stratalake.sinks.tables import read_version, write_version

PASSAGE = 50
GRAM = 26
REACH = PASSAGE - GRAM
BATCHES = 4
#: Longer texts are sampled in overlapping pieces of this many bytes.
PIECE = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(PIECE + 4 * PASSAGE, _STEP)]))
_INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(PIECE + 4 * PASSAGE, np.uint64(pow(int(_STEP), -1, 1 << 64)))]))
_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * _STEP)
_PLACE_BITS = np.uint64(20)

#: 32 bits of the first bytes' fingerprint, beyond those that chose the shard, and 48 of the reach's.
SUFFIX = np.dtype([("gram", "u4"), ("reach", "u8"), ("doc", "i8"), ("place", "i4")])
RUN = np.dtype([("hash", "u8"), ("doc", "i8"), ("place", "i4")])
COVERED, EDGE, LEVEL = 0, 1, 2


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(offset, lead, bytes) of pieces; each answers for PIECE runs from ``lead`` on.

    What lies before and after those runs is all that their suffixes reach.
    """
    for at in range(0, len(data) - PASSAGE + 1, PIECE):
        start = max(0, at - REACH)
        yield start, at - start, data[start:at + PIECE + 2 * PASSAGE]


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[np.uint64(0)], np.cumsum(_CODES[data] * _POWERS[:len(data)])])


def _span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix64((sums[end] - sums[start]) * _INVERSES[start])


def sample_suffixes(data: np.ndarray, lead: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, gram, reach, first run, end of runs) of each sampled suffix of a piece.

    The runs are the starts of the PASSAGE-byte strings for which the place was chosen.
    """
    sums = _prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = _span_hash(sums, at, at + GRAM)
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < REACH + 1:
        least = np.minimum(least[:width - REACH - 1], least[REACH + 1 - width:])
    chosen = (least & np.uint64((1 << 20) - 1)).astype(np.int64)[lead:lead + PIECE]
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    place = chosen[first]
    low, high = np.maximum(place - REACH, 0), np.minimum(place + PASSAGE, len(data))
    reach = mix64(_span_hash(sums, low, high) + (place - low).astype(np.uint64))
    return place, grams[place], reach, first + lead, np.append(first[1:], len(chosen)) + lead


def _pack(rows: np.ndarray) -> bytes:
    """``rows`` byte by byte, all first bytes in front, so that shuffles and files compress them."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), rows.itemsize).T.tobytes()


def _unpack(packed: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(p, np.uint8).reshape(kind.itemsize, -1).T for p in packed]
    return np.concatenate(parts).reshape(-1).view(kind) if parts else np.zeros(0, kind)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


PACKED = "shard int, kind int, rows binary"


def _first_seen(rows: np.ndarray, keys: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order by ``keys`` and doc, which rows in it are the first of their keys, doc of that first)."""
    order = np.lexsort((rows["doc"], *[rows[k] for k in reversed(keys)]))
    rows = rows[order]
    first = np.zeros(len(rows), bool)
    first[:1] = True
    for key in keys:
        first[1:] |= rows[key][1:] != rows[key][:-1]
    return order, first, rows["doc"][np.flatnonzero(first)][np.cumsum(first) - 1]


def _deal(rows: np.ndarray, fingerprint: np.ndarray, keys: tuple[str, ...], shards: int) -> pa.RecordBatch:
    """``rows``, in the order of their texts, packed by shard of their ``fingerprint``.

    Repeats of an earlier document in the same task are answered here.  They pass on under
    negative shards, so a passage in very many documents loads no single task.
    """
    order, _, holder = _first_seen(rows, keys)
    answered = np.empty(len(rows), bool)
    answered[order] = holder < rows["doc"][order]
    shard = (fingerprint >> np.uint64(33)).astype(np.int64) % shards
    shard[answered] = -1 - rows["doc"][answered] % shards
    order = np.argsort(shard.astype(np.int16) if shards < 1 << 15 else shard, kind="stable")
    shard, rows = shard[order], rows[order]
    cuts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1))
    packed = [_pack(part) for part in np.split(rows, cuts[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([pa.array(shard[cuts], pa.int32()), pa.array([LEVEL] * len(cuts), pa.int32()), pa.array(packed, pa.binary())],
                                      ["shard", "kind", "rows"])


def suffix_lists(docs: DataFrame, shards: int) -> DataFrame:
    """The sampled suffixes of each task's texts, dealt out by their first bytes."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, prints, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for start, lead, piece in _pieces(_bytes(text)):
                    place, gram, reach, _, _ = sample_suffixes(piece, lead)
                    rows = np.empty(len(place), SUFFIX)
                    rows["gram"], rows["reach"], rows["doc"], rows["place"] = gram & np.uint64(0xFFFFFFFF), reach >> np.uint64(16), doc, place + start
                    waiting.append(rows)
                    prints.append(gram)
                    held += len(rows)
                if held > 1_000_000:
                    yield _deal(np.concatenate(waiting), np.concatenate(prints), ("gram", "reach"), shards)
                    waiting, prints, held = [], [], 0
        if held:
            yield _deal(np.concatenate(waiting), np.concatenate(prints), ("gram", "reach"), shards)

    return docs.mapInArrow(sample, PACKED)


def merge_scan(group: pa.Table) -> pa.Table:
    """Scan a batch's suffixes against the levels, in one range of the order.

    ``kind`` is LEVEL for the batch, 3 for levels that merge with it and 4 for levels that
    stay.  Gives the repeated places, the places where a passage may begin or end, and the
    new sorted list, without repeats.
    """
    packed = group.column("rows").to_pylist()
    shard = group.column("shard")[0].as_py()

    def places(rows: np.ndarray) -> np.ndarray:
        rows = rows.copy()
        rows["gram"], rows["reach"] = 0, 0
        return rows

    if shard < 0:                                   # repeats that their task found
        out = [(COVERED, places(_unpack(packed, SUFFIX)))]
    else:
        rows = _unpack(packed, SUFFIX)
        kinds = np.repeat(group.column("kind").to_numpy(), [len(p) // SUFFIX.itemsize for p in packed])
        order, first, holder = _first_seen(rows, ("gram", "reach"))
        rows, new = rows[order], kinds[order] == LEVEL
        covered = new & (holder < rows["doc"])
        starts = np.flatnonzero(np.diff(rows["gram"].astype(np.int64), prepend=-1))
        sizes = np.diff(np.append(starts, len(rows)))
        several = np.add.reduceat(first.astype(np.int64), starts) > 1
        apart = np.minimum.reduceat(rows["doc"], starts) < np.maximum.reduceat(rows["doc"], starts)
        asked = np.logical_or.reduceat(new & ~covered, starts)
        edge = np.repeat(several & apart & asked, sizes) & ~covered
        out = [(COVERED, places(rows[covered])), (EDGE, places(rows[edge])), (LEVEL, rows[first & (kinds[order] != 4)])]
    return pa.table({"shard": pa.array([shard] * len(out), pa.int32()), "kind": pa.array([k for k, _ in out], pa.int32()),
                     "rows": pa.array([_pack(r) for _, r in out], pa.binary())})


def kept_levels(spark: SparkSession, index: str) -> tuple[dict[int, Stored], int | None]:
    """The sorted lists kept in folder ``index`` by the number of batches in them, and the shards they are dealt over."""
    listed = read_version(spark, index)
    rows = listed.collect() if listed is not None else []       # one row for each level, so their number is a logarithm
    levels = {r["batches"]: Stored(spark, r["path"], "kind", spark.read.schema(PACKED).parquet(r["path"])) for r in rows}
    return levels, rows[0]["shards"] if rows else None


def scan_batches(spark: SparkSession, docs: DataFrame, batches: int, shards: int, levels: dict[int, Stored], index: str | None = None) -> DataFrame:
    """(doc_id, note) of every repeated place and every edge, batch by batch.

    ``levels`` are the lists to begin with; their files stay.  With ``index``, the lists at
    the end are published there.
    """
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01))) if batches > 1 else []
    limits = [None, *bounds, None]
    levels, earlier = dict(levels), list(levels.values())
    found = None
    for low, high in zip(limits[:-1], limits[1:]):
        part = docs
        if low is not None:
            part = part.where(F.col("doc_id") > int(low))
        if high is not None:
            part = part.where(F.col("doc_id") <= int(high))
        size, merging = 1, []
        while size in levels:
            merging.append(size)
            size *= 2
        rows = suffix_lists(part, shards)
        for level_size, level in levels.items():
            rows = rows.unionByName(level.table.where(F.col("kind") == LEVEL).withColumn("kind", F.lit(3 if level_size in merging else 4)))
        scanned = rows.groupBy("shard").applyInArrow(merge_scan, PACKED)
        if high is None and index is None:          # no batch follows that would need the list
            scanned = scanned.where(F.col("kind") != LEVEL)
        scanned = store_parts(spark, scanned, "suffix-scan", "kind", index)
        for level in map(levels.pop, merging):
            if level not in earlier:
                level.drop(LEVEL)
        levels[size] = scanned
        notes = scanned.table.where(F.col("kind") != LEVEL)
        found = notes if found is None else found.unionByName(notes)
    if index is None:
        for level in levels.values():
            if level not in earlier:
                level.drop(LEVEL)
    else:
        listed = [(size, level.path, shards) for size, level in levels.items()]
        write_version(spark, spark.createDataFrame(listed, "batches int, path string, shards int"), index)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = _unpack([packed], SUFFIX)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows["doc"])), pa.array(rows["place"] * 2 + kind, pa.int32())], ["doc_id", "note"])

    return found.select("kind", "rows").mapInArrow(unpack, "doc_id bigint, note int")


def edge_runs(noted: DataFrame, shards: int) -> DataFrame:
    """(doc_id, note) of the runs around passage edges that an earlier document holds too."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text, notes in zip(*(batch.column(i).to_pylist() for i in range(3))):
                edges = np.unique(notes) // 2
                for start, lead, piece in _pieces(_bytes(text)):
                    place, _, _, first, end = sample_suffixes(piece, lead)
                    wanted = np.isin(place + start, edges)
                    first, count = first[wanted], (end - first)[wanted]
                    runs = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                    rows = np.empty(len(runs), RUN)
                    rows["hash"], rows["doc"], rows["place"] = _span_hash(_prefix_sums(piece), runs, runs + PASSAGE), doc, runs + start
                    parts.append(rows)
            if parts:
                rows = np.concatenate(parts)
                yield _deal(rows, rows["hash"], ("hash",), shards)

    def compare(group: pa.Table) -> pa.Table:
        rows = _unpack(group.column("rows").to_pylist(), RUN)
        if group.column("shard")[0].as_py() >= 0:
            order, _, holder = _first_seen(rows, ("hash",))
            rows = rows[order][holder < rows["doc"][order]]
        return pa.table({"doc_id": pa.array(np.ascontiguousarray(rows["doc"])), "note": pa.array(rows["place"] * 2 + EDGE, pa.int32())})

    return noted.mapInArrow(cut, PACKED).groupBy("shard").applyInArrow(compare, "doc_id bigint, note int")


def repeated_bytes(size: int, notes: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` bytes is repeated, by the notes on a text."""
    places, whole = notes // 2, notes % 2 == COVERED
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.where(whole, np.maximum(places - REACH, 0), places), 1)
    np.add.at(change, np.minimum(places + PASSAGE, size), -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeats(spark: SparkSession, docs: DataFrame, batches: int = BATCHES, index: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (bytes) for every row.

    Removes each byte covered by a run of PASSAGE bytes that also starts in a document with
    a smaller doc_id; reads doc_id and text only.  Null texts are empty.  Repeats within one
    document stay, as do rows without an id.  Ids must be unique.  What is kept may start or
    end inside a character, so it comes as bytes.

    With a folder ``index``, the suffix lists are kept there, and a later call with new
    documents of higher ids removes what any document so far holds.  It needs those
    documents as ``earlier``: their texts settle where a shared passage begins and ends.
    A call repeated after a stop gives the same rows.
    """
    ship_package(spark)
    levels, shards = kept_levels(spark, index) if index else ({}, None)
    if levels and earlier is None:
        raise ValueError(f"the index {index} holds documents already; pass them as earlier")
    shards = shards or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def long_enough(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= PASSAGE))

    slim, known = docs.select(F.col("doc_id").cast("bigint"), "text"), long_enough(docs)
    notes = scan_batches(spark, known, batches, shards, levels, index)
    if levels:
        known = known.unionByName(long_enough(earlier))
    edges = notes.where(F.col("note") % 2 == EDGE).groupBy("doc_id").agg(F.collect_set("note").alias("notes"))
    runs = store(spark, edge_runs(known.join(edges, "doc_id"), shards), "passage-edges")
    spans = notes.where(F.col("note") % 2 == COVERED).unionByName(runs).groupBy("doc_id").agg(F.collect_list("note").alias("notes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, notes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = _bytes(text)
                gone = repeated_bytes(len(data), np.array(notes or [], np.int64))
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return slim.join(spans, "doc_id", "left").select("doc_id", "text", "notes").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure and fingerprint every document without the passages that earlier ones hold."""
    return remove_repeats(spark, read_input(spark, tables_dir, "documents")).drop("kept")
