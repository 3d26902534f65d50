"""Find and group near-duplicate texts by the Jaccard similarity of their word n-grams.

The join is exact.  Every set of shingles is sorted by several global orders, each with
rare shingles first.  By the prefix principle two similar sets share one of their first
few shingles under every order.  The first order finds candidates, the others sift them,
and whole sets are compared only for pairs that pass all.  A text travels only to partners
that the outlines of both sets, a few bits a shingle, do not rule out.

Equal sets are one node from the start.  A shingle in the prefix of many sets first links
each of them to one hub, the set with the fewest rarer shingles.  Only sets that stay
apart from their hub are then paired with the rest, so a large group of near copies costs
about as many comparisons as it has members.  These pairs pass the outlines and then have
their whole sets compared, without the further orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratalake.llm.scratch import store
from stratalake.llm.wordhash import byte_codes, mix64, shingle_hashes, text_slices, word_hashes
from stratalake.operators.graph import connected_components
from stratalake.session import read_input, ship_package

WORDS = 4
PERCENT = 85
ORDERS = 3
#: How common a shingle is gets counted in 2^17 hash buckets, whatever the size of the corpus.
COUNTER_BITS = 17
#: Prefix groups up to this size are paired directly, larger ones through a hub.
DIRECT_GROUP = 32
#: Outsiders and members of a family that meet in one task, as outlines and as texts.
OUTLINE_BLOCK = 4000
FAMILY_BLOCK = 1000
#: Shingles counted this often above their bucket's noise skip the grouping by task.
HOT = 10_000
_POSTING = np.dtype([("shingle", "u8"), ("node", "i8"), ("size", "i4"), ("place", "i4")])
_FLUSH = 500_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; none for a null text or one without words."""
    codes = byte_codes()
    for _, data, offsets in text_slices(texts):
        words, before = word_hashes(data, offsets, codes)
        for low, high in zip(before[:-1], before[1:]):
            yield shingle_hashes(words[low:high], size)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def set_print(shingles: np.ndarray) -> int:
    """64-bit fingerprint of a set; equal sets have equal prints."""
    with np.errstate(over="ignore"):
        whole = np.array([mix64(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))], np.uint64)
    return int(mix64(whole).astype(np.int64)[0])


def outline(shingles: np.ndarray) -> bytes:
    """One to two bits a shingle: whether an odd number of shingles falls on each place.

    Outlines of two sets differ in at most as many bits as the sets differ in shingles.
    """
    places = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((mix64(shingles) & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _widths(outlines: list[bytes]) -> np.ndarray:
    return np.array([len(o) for o in outlines], np.int64)


def _stack(outlines: list[bytes], rows: np.ndarray) -> np.ndarray:
    """Outlines of one width as rows of 64-bit values."""
    return np.frombuffer(b"".join([outlines[i] for i in rows]), np.uint64).reshape(len(rows), -1)


def _fold(outlines: np.ndarray, width: int) -> np.ndarray:
    """Each row's outline as a set of at most ``width`` bytes has it; widths differ by a factor of 2 at most."""
    half = outlines.shape[1] // 2
    return outlines if 8 * outlines.shape[1] <= width else outlines[:, :half] ^ outlines[:, half:]


def _within(apart: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets that differ in at least ``apart`` shingles can be similar."""
    return (100 + percent) * apart <= (100 - percent) * (sizes + other_sizes)


def possible_pairs(left: list[bytes], left_sizes: np.ndarray, right: list[bytes], right_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets of each left outline and the right one beside it may be similar."""
    possible = np.zeros(len(left), bool)
    widths = np.stack([_widths(left), _widths(right)], axis=1)
    for a, b in np.unique(widths, axis=0):
        if max(a, b) <= 2 * min(a, b):              # others differ too much in size
            rows = np.flatnonzero((widths == (a, b)).all(axis=1))
            apart = np.bitwise_count(_fold(_stack(left, rows), b) ^ _fold(_stack(right, rows), a)).sum(axis=1, dtype=np.int64)
            possible[rows] = _within(apart, left_sizes[rows], right_sizes[rows], percent)
    return possible


def possible_partners(asks: list[bytes], ask_sizes: np.ndarray, known: list[bytes], known_sizes: np.ndarray,
                      percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each asking outline, in one or more parts, the known ones whose sets may be similar to its own."""
    widths, known_widths = _widths(asks), _widths(known)
    for b in np.unique(known_widths):
        partners = np.flatnonzero(known_widths == b)
        held = _stack(known, partners)
        for a in np.intersect1d(widths, [b // 2, b, 2 * b]):
            rows = np.flatnonzero(widths == a)
            theirs = _fold(held, a)
            for row, own in zip(rows, _fold(_stack(asks, rows), b)):
                apart = np.bitwise_count(theirs ^ own).sum(axis=1, dtype=np.int64)
                yield row, partners[_within(apart, ask_sizes[row], known_sizes[partners], percent)]


def ordered_prefix(shingles: np.ndarray, levels: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The shingles that a similar set must share one of, under global order number ``order``.

    An order sorts by how common a shingle is, then by a hash of its own, then by value.
    """
    level = levels[_bucket(shingles)].astype(np.uint64) << np.uint64(44)
    rank = level | (mix64(shingles + np.uint64(order)) >> np.uint64(20))
    return shingles[np.argsort(rank, kind="stable")[:len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def similar(left: np.ndarray, right: np.ndarray, levels: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, asking the further orders first."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    for order in range(1, ORDERS):
        a, b = (ordered_prefix(s, levels, order, percent) for s in (left, right))
        if len(np.intersect1d(a, b, assume_unique=True)) == 0:
            return False
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)


def measure_sets(spark: SparkSession, docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n_shingles, node, outline) of every row, and how common each bucket's shingles are."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["counter", "doc_id", "n_shingles", "node", "outline"]
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            sizes, prints, outlines = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                prints.append(set_print(shingles) if len(shingles) else None)
                outlines.append(outline(shingles) if len(shingles) else None)
                np.add.at(counts, _bucket(shingles), 1)
            yield pa.RecordBatch.from_arrays([pa.array([False] * len(batch)), batch.column(0), pa.array(sizes, pa.int64()),
                                              pa.array(prints, pa.int64()), pa.array(outlines, pa.binary())], names)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(used), bool)), pa.array(used), pa.array(counts[used]),
                                          pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.binary())], names)

    slim = docs.select(F.col("doc_id").cast("bigint"), "text")
    measured = store(spark, slim.mapInArrow(measure, "counter boolean, doc_id bigint, n_shingles bigint, node bigint, outline binary"), "shingle-sets")
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for bucket, count in measured.where("counter").groupBy("doc_id").agg(F.sum("n_shingles")).collect():
        counts[bucket] = count
    noise = float(np.median(counts))
    levels = np.clip((counts - noise) / (1 + 4 * noise ** 0.5), 0, (1 << 19) - 1).astype(np.int32)
    hot = (counts - noise > HOT + 4 * noise ** 0.5).astype(np.int32) << 19
    return measured.where(~F.col("counter")).drop("counter"), levels | hot


def find_candidates(docs: DataFrame, levels: np.ndarray, words: int, percent: int, shards: int) -> DataFrame:
    """Pairs of nodes from small prefix groups, and the members of large ones.

    Rows have either ``other`` (a pair) or ``shingle`` with size and place (a member).
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            if not waiting:
                return
            postings = np.concatenate(waiting)
            waiting.clear()
            shard = (postings["shingle"] % np.uint64(shards)).astype(np.int32)
            hot = levels[_bucket(postings["shingle"])] >= 1 << 19
            shard[hot] = -1 - (postings["node"][hot] % shards)
            order = np.argsort(shard, kind="stable")
            shard, postings = shard[order], postings[order]
            cuts = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1))
            packed = [p.tobytes() for p in np.split(postings, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(shard[cuts]), pa.array(packed, pa.binary())], ["shard", "postings"])

        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                if len(shingles) == 0 or (node := set_print(shingles)) in seen:
                    continue
                seen.add(node)
                prefix = ordered_prefix(shingles, levels, 0, percent)
                rows = np.empty(len(prefix), _POSTING)
                rows["shingle"], rows["node"], rows["size"], rows["place"] = prefix, node, len(shingles), np.arange(len(prefix))
                waiting.append(rows)
                held += len(rows)
                if held > _FLUSH:
                    yield from flush()
                    held = 0
        yield from flush()

    def pair(table: pa.Table) -> pa.Table:
        postings = np.concatenate([np.frombuffer(b.as_py(), _POSTING) for b in table.column("postings")])
        postings = postings[np.lexsort((postings["node"], postings["shingle"]))]
        fresh = np.ones(len(postings), bool)      # equal sets read by several tasks
        fresh[1:] = (np.diff(postings["node"]) != 0) | (np.diff(postings["shingle"]) != 0)
        postings = postings[fresh]
        starts = np.flatnonzero(np.diff(postings["shingle"], prepend=~postings["shingle"][:1]))
        sizes = np.diff(np.append(starts, len(postings)))
        hot = table.column("shard")[0].as_py() < 0
        left, right = [], []
        for size in [] if hot else np.unique(sizes[(sizes > 1) & (sizes <= DIRECT_GROUP)]):
            group = postings[starts[sizes == size][:, None] + np.arange(size)]
            a, b = np.triu_indices(size, 1)
            x, y = group[:, a].ravel(), group[:, b].ravel()
            fits = _may_link(x["size"].astype(np.int64), x["place"], y["size"].astype(np.int64), y["place"], percent)
            left.append(np.minimum(x["node"], y["node"])[fits])
            right.append(np.maximum(x["node"], y["node"])[fits])
        pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0) if left else np.zeros((0, 2), np.int64)
        members = postings if hot else postings[np.repeat(sizes > DIRECT_GROUP, sizes)]
        gap = pa.nulls
        return pa.table({
            "node": pa.array(np.concatenate([pairs[:, 0], members["node"]])),
            "other": pa.concat_arrays([pa.array(np.ascontiguousarray(pairs[:, 1])), gap(len(members), pa.int64())]),
            "shingle": pa.concat_arrays([gap(len(pairs), pa.int64()), pa.array(members["shingle"].astype(np.int64))]),
            "size": pa.concat_arrays([gap(len(pairs), pa.int32()), pa.array(np.ascontiguousarray(members["size"]))]),
            "place": pa.concat_arrays([gap(len(pairs), pa.int32()), pa.array(np.ascontiguousarray(members["place"]))])})

    posted = docs.select("text").mapInArrow(post, "shard int, postings binary")
    return posted.groupBy("shard").applyInArrow(pair, "node bigint, other bigint, shingle bigint, size int, place int")


def _may_link(size, place, other_size, other_place, percent: int):
    """Whether sets whose first common shingle lies at these places can be similar.

    Nothing before it is shared, which bounds the intersection.  For numbers, arrays or columns.
    """
    rest, other_rest = size - place, other_size - other_place
    total = size + other_size
    return ((100 + percent) * rest >= percent * total) & ((100 + percent) * other_rest >= percent * total)


def sift(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) rows of ``pairs`` that the outlines of both sets do not rule out."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(4).to_pylist()
            possible = possible_pairs(left, batch.column(3).to_numpy(), right, batch.column(5).to_numpy(), percent)
            yield batch.select(["src", "dst"]).filter(pa.array(possible))

    def of(end: str) -> DataFrame:
        return outlines.select(F.col("doc_id").alias(end), F.col("outline").alias(f"{end}_outline"), F.col("n_shingles").alias(f"{end}_size"))

    both = pairs.join(of("src"), "src").join(of("dst"), "dst")
    return both.select("src", "dst", "src_outline", "src_size", "dst_outline", "dst_size").mapInArrow(check, "src bigint, dst bigint")


def verify(spark: SparkSession, docs: DataFrame, pairs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """The (src, dst) rows of ``pairs``, given by doc_id, whose texts are similar."""
    pairs = store(spark, pairs, "candidate-pairs")
    ends = pairs.select(F.col("src").alias("doc_id"), F.lit(True).alias("first")).unionByName(
        pairs.select(F.col("dst").alias("doc_id"), F.lit(False).alias("first")))
    ends = ends.groupBy("doc_id").agg(F.bool_or("first").alias("first"))
    texts = store(spark, docs.select("doc_id", "text").join(ends, "doc_id"), "candidate-texts")
    own = texts.where("first").select(F.col("doc_id").alias("src"), F.lit(None).cast("bigint").alias("dst"), "text")
    other = pairs.join(texts.select(F.col("doc_id").alias("dst"), "text"), "dst").select("src", "dst", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, left = None, None
        for batch in batches:
            source, target = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            links = []
            for src, dst, shingles in zip(source, target, shingle_sets(batch.column(2), words)):
                if dst is None:
                    owner, left = src, shingles
                elif src == owner and similar(left, shingles, levels, percent):
                    links.append((src, dst))
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["src", "dst"])

    rows = own.unionByName(other).repartition("src").sortWithinPartitions("src", F.col("dst").asc_nulls_first())
    return rows.mapInArrow(compare, "src bigint, dst bigint")


def group_similar(spark: SparkSession, docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``; reads doc_id and text only.

    Texts link when 100 * intersection >= percent * union of their shingle sets.  The
    component is the smallest doc_id reachable by links.  Null texts and texts without words
    link with nothing.  Ids must be unique; a row without an id has no component of its own.
    ``percent`` must be over 50.
    """
    if percent <= 50:
        raise ValueError(f"percent must be over 50, not {percent}")
    ship_package(spark)
    sets, levels = measure_sets(spark, docs, words)
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = store(spark, find_candidates(docs, levels, words, percent, shards), "prefix-groups")
    first = sets.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("first_id"))
    outlines = sets.select("doc_id", "n_shingles", "outline")

    def by_id(pairs: DataFrame) -> DataFrame:
        """Nodes as the smallest doc_id that has them; each pair once, ``src`` from ``node``."""
        return (pairs.join(first.withColumnRenamed("first_id", "src"), "node")
                .join(first.select(F.col("node").alias("other"), F.col("first_id").alias("dst")), "other").select("src", "dst").distinct())

    direct = found.where(F.col("other").isNotNull()).select("node", "other")
    members = found.where(F.col("shingle").isNotNull()).drop("other")
    hubs = members.groupBy("shingle").agg(F.min(F.struct("place", "size", "node")).alias("hub"))
    spokes = members.join(hubs, "shingle").where((F.col("node") != F.col("hub.node")) & _may_link(
        F.col("size"), F.col("place"), F.col("hub.size"), F.col("hub.place"), percent)).select("node", F.col("hub.node").alias("other"))
    links = store(spark, verify(spark, docs, sift(by_id(direct.unionByName(spokes)), outlines, percent), levels, words, percent), "text-links")
    labels = connected_components(links)
    if not members.isEmpty():
        links = store(spark, links_past_hubs(spark, docs, outlines, members, hubs, first, labels, words, percent), "text-links")
        if not links.isEmpty():
            labels = connected_components(links.unionByName(labels.select(F.col("node").alias("src"), F.col("component").alias("dst"))))
    return (sets.drop("outline").join(first, "node", "left").join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def deal_blocks(family: DataFrame, size: int) -> DataFrame:
    """Rows of ``family`` dealt out so that every asking row meets every asked one of its family once.

    A (family, row, column) block has about ``size`` rows of either kind.
    """
    sizes = family.groupBy("family").agg(F.count(F.when(F.col("asks"), 1)).alias("rows"), F.count(F.when(~F.col("asks"), 1)).alias("columns"))
    sizes = sizes.where("rows > 0").select("family", *(F.ceil(F.col(c) / size).cast("int").alias(c) for c in ("rows", "columns")))

    def block(count: str) -> Column:
        return F.array(F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int"))

    def every(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    family = family.join(sizes.where("columns > 0"), "family")
    family = family.withColumn("row", F.explode(F.when(F.col("asks"), block("rows")).otherwise(every("rows"))))
    return family.withColumn("column", F.explode(F.when(F.col("asks"), every("columns")).otherwise(block("columns")))).drop("rows", "columns")


def links_past_hubs(spark: SparkSession, docs: DataFrame, outlines: DataFrame, members: DataFrame, hubs: DataFrame, first: DataFrame,
                    labels: DataFrame, words: int, percent: int) -> DataFrame:
    """(src, dst) links of the members that share no component with their group's hub.

    Groups whose hubs are linked form one family.  Its outsiders meet all its members in
    blocks, first as outlines.  Texts follow only for those with a possible partner, once
    per block, so no pair becomes a row.
    """
    placed = first.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "node", F.col("first_id").alias("doc_id"), F.coalesce("component", "first_id").alias("component"))
    hub_family = hubs.select("shingle", F.col("hub.node").alias("node")).join(placed, "node").select("shingle", F.col("component").alias("family"))
    family = store(spark, members.select("shingle", "node").join(hub_family, "shingle").select("family", "node").distinct().join(placed, "node").drop("node"), "families")
    outside = family.where(F.col("component") != F.col("family")).withColumn("asks", F.lit(True))

    def meet(group: pa.Table) -> pa.Table:
        asks, ids, component, sizes = (group.column(c).to_numpy() for c in ("asks", "doc_id", "component", "n_shingles"))
        drawn = group.column("outline").to_pylist()
        asking, known = np.flatnonzero(asks), np.flatnonzero(~asks)
        hits = np.zeros(len(asks), bool)
        for i, found in possible_partners([drawn[i] for i in asking], sizes[asking], [drawn[i] for i in known], sizes[known], percent):
            found = known[found]
            found = found[component[found] != component[asking[i]]]
            hits[found] = True
            hits[asking[i]] |= len(found) > 0
        return group.select(["family", "doc_id", "component", "asks"]).filter(pa.array(hits))

    dealt = deal_blocks(outside.unionByName(family.withColumn("asks", F.lit(False))), OUTLINE_BLOCK)
    met = dealt.join(outlines, "doc_id").groupBy("family", "row", "column").applyInArrow(meet, "family bigint, doc_id bigint, component bigint, asks boolean")
    dealt = deal_blocks(store(spark, met.distinct(), "possible-partners"), FAMILY_BLOCK)
    wanted = dealt.select("doc_id").distinct()
    texts = store(spark, docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "family-texts")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks, ids, component = (group.column(c).to_numpy() for c in ("asks", "doc_id", "component"))
        sets = list(shingle_sets(group.column("text").chunk(0), words))
        sizes = np.array([len(s) for s in sets])
        known = np.flatnonzero(~asks)
        shingles = np.concatenate([sets[i] for i in known] or [np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(known)), sizes[known])
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        links = []
        for i in np.flatnonzero(asks):
            low, high = np.searchsorted(shingles, sets[i], "left"), np.searchsorted(shingles, sets[i], "right")
            count = high - low
            held = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(owner[held], minlength=len(known))
            linked = known[100 * both >= percent * (sizes[i] + sizes[known] - both)]
            _, one = np.unique(component[linked], return_index=True)       # one link joins a whole component
            links.extend((ids[i], ids[j]) for j in linked[one] if component[j] != component[i])
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return dealt.join(texts, "doc_id").groupBy("family", "row", "column").applyInArrow(compare, "src bigint, dst bigint")


def keep_one_each(spark: SparkSession, docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of similar texts, all columns kept."""
    groups = group_similar(spark, docs, words, percent)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def run_similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the corpus's documents by similarity."""
    return group_similar(spark, read_input(spark, tables_dir, "documents"))
