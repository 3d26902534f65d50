"""File scans, listings, batch appends and the paged API source."""

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from stratalake.sources import batches, files

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local(path):
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


class MemoryPages:
    """Made-up listing API kept in memory."""

    def __init__(self, total, fail_page=None):
        self.total, self.fail_page = total, fail_page

    def meta(self):
        return 200, json.dumps({"total": self.total})

    def page(self, page, per_page):
        if page == self.fail_page:
            return 503, []
        first = (page - 1) * per_page
        return 200, [json.dumps({"id": str(i)}) for i in range(first, min(first + per_page, self.total))]


def test_json_array_scan(spark, scratch):
    folder = _local(scratch)
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/good.json", "w") as fh:
        fh.write('[\n{"id": "a", "name": 1.50, "phone": {"m": "1", "e": null}},\nnull,\n42,\n{"id": "b", "x": 1}\n]\n')
    with open(f"{folder}/bad.json", "w") as fh:      # a made-up truncated file
        fh.write('[\n{"id": "c"},\n{"id": "d", "na\n]\n')
    rows, bad = files.json_array_scan(spark, scratch)
    got = sorted((r["id"], r["name"], r["phone"]) for r in rows.collect())
    assert got == [("a", "1.5", '{"m":"1","e":null}'), ("b", None, None)]
    assert [r["path"].rsplit("/", 1)[1] for r in bad.collect()] == ["bad.json"]


def test_file_manifest_and_tree_scan(spark, scratch):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    df.where("id < 30").write.parquet(f"{scratch}/tree/p1")
    df.where("id >= 30").write.parquet(f"{scratch}/tree/deeper/still/p2")
    with open(_local(f"{scratch}/tree/deeper/notes.txt"), "w") as fh:
        fh.write("x")
    scanned = files.parquet_tree_scan(spark, f"{scratch}/tree")
    assert scanned.columns == ["id", "twice"]
    assert sorted(r["id"] for r in scanned.collect()) == list(range(100))
    listed = files.file_manifest(spark, f"{scratch}/tree", ".txt").collect()
    assert [(r["path"], r["length"]) for r in listed] == [("deeper/notes.txt", 1)]
    everything = files.file_manifest(spark, f"{scratch}/tree", "")
    assert everything.count() > 2


def test_append_batches_by_position_skipping_unreadable(spark, scratch):
    spark.createDataFrame([(1, "a")], "id long, v string").write.parquet(f"{scratch}/b1")
    spark.createDataFrame([(2, "b"), (2, "b")], "key long, value string").write.parquet(f"{scratch}/b2")
    os.makedirs(_local(f"{scratch}/b3"))
    with open(_local(f"{scratch}/b3/part-0.parquet"), "wb") as fh:   # made-up corrupt batch
        fh.write(b"made-up corrupt batch")
    out, skipped = batches.append_batches(spark, [f"{scratch}/b1", f"{scratch}/b3", f"{scratch}/b2"])
    assert out.columns == ["id", "v"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b"), (2, "b")]
    assert skipped == [f"{scratch}/b3"]


def test_a_batch_with_one_bad_file_is_skipped_as_a_whole(spark, scratch):
    """The bad file is made up: text under a Parquet name."""
    from stratalake.sources.batches import append_batches
    for name in ("a", "b"):
        spark.range(4).repartition(2).write.parquet(f"{scratch}/{name}")
    spark.createDataFrame([("not parquet",)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/b")
    rows, skipped = append_batches(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert skipped == [f"{scratch}/b"] and rows.count() == 4
