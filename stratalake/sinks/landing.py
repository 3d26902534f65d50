"""Land raw records as numbered, dated JSON-array files.

Layout: ``<root>/files/source=<S>/load_date=<YYYY-MM-DD>/attempt=<A>/PART_<n>_AT_<yyyy_mm_dd>.json``.
Each file is one JSON array with one element per line, elements byte for byte
as the API sent them, at most 1,000 per file.

Every landing is an attempt with folders of its own.  Once all its files are
written, one row per load in ``<root>/published`` names it, and from then on
readers see this attempt alone.  A shorter extract thus leaves nothing of the
longer one before it, and a landing that stops midway changes nothing.

Spark's built-in writers name their own part files, so the files are written
by a Python data source writer (``format("bronze_json_array")``).  Rows arrive
hash-partitioned by file and sorted by position, so each task streams whole
files with bounded memory.  A file is first written under a hidden temporary
name and then renamed into place, so a retried task rewrites the same names
with the same content.  Storage goes through ``pyarrow.fs``; the root may be
any path that Spark reads, and one without a scheme lies where Spark finds it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT_NAME = "bronze_json_array"
LANDED_COLUMNS = ("source", "load_date", "file_name", "record_index", "record")


def filesystem_for(root: str):
    """(filesystem, path) for a local path, a ``file:`` URI or an object-store URI."""
    from pyarrow import fs as pafs
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if root.startswith(("s3a://", "s3n://")):       # Hadoop's names for the same store
        root = "s3://" + root.split("://", 1)[1]
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system on which Spark finds it."""
    plain = spark._jvm.org.apache.hadoop.fs.Path(path)
    return plain.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(plain).toString()


def folder_value(text: str) -> str:
    """``text`` as Spark writes it in the name of a partition folder."""
    return re.sub(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""", lambda sign: f"%{ord(sign[0]):02X}", text)


class _FilesWritten(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class _BronzeArrayWriter(DataSourceWriter):
    def __init__(self, root: str, attempt: str):
        self.root, self.attempt = root, attempt

    def write(self, rows):
        filesystem, base = filesystem_for(self.root)
        written: list[str] = []
        current = None
        out = None
        tmp = final = None
        count = 0

        def close():
            if out is not None:
                out.write(b"\n]\n" if count else b"]\n")
                out.close()
                filesystem.move(tmp, final)
                written.append(final)

        for row in rows:
            key = (row["source"], row["load_date"], row["file_name"])
            if key != current:
                close()
                current = key
                folder = f"{base}/source={folder_value(row['source'])}/load_date={row['load_date'].isoformat()}/attempt={self.attempt}"
                filesystem.create_dir(folder, recursive=True)
                final = f"{folder}/{row['file_name']}"
                tmp = f"{folder}/.{row['file_name']}.{uuid.uuid4().hex}.tmp"
                out = filesystem.open_output_stream(tmp)
                out.write(b"[\n")
                count = 0
            if "\n" in row["record"]:
                raise ValueError(f"a record of {row['source']} holds a line break; landed files hold one record per line")
            if count:
                out.write(b",\n")
            out.write(row["record"].encode("utf-8"))
            count += 1
        close()
        return _FilesWritten(written)

    def commit(self, messages):
        return None

    def abort(self, messages):
        return None


class BronzeArraySource(DataSource):
    """Write-only data source for landed bronze files (options ``path`` and ``attempt``)."""

    @classmethod
    def name(cls):
        return FORMAT_NAME

    def schema(self):
        return "source string, load_date date, file_name string, record_index int, record string"

    def writer(self, schema, overwrite):
        return _BronzeArrayWriter(self.options["path"], self.options["attempt"])


def register(spark: SparkSession) -> None:
    from stratalake.session import ship_package

    ship_package(spark)
    spark.dataSource.register(BronzeArraySource)


def write_landed(spark: SparkSession, placed: DataFrame, root: str, loads: DataFrame) -> None:
    """Land rows placed by ``assign_files`` under ``root``, replacing each of ``loads``.

    ``loads`` holds the (source, load_date) pairs that this landing answers for.  One
    without rows is then empty, whatever was landed for it before.
    """
    register(spark)
    attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    ordered = (placed.select(*LANDED_COLUMNS)
               .repartition("source", "load_date", "file_name")
               .sortWithinPartitions("source", "load_date", "file_name", "record_index"))
    ordered.write.format(FORMAT_NAME).mode("append").option("path", f"{qualified(spark, root)}/files").option("attempt", attempt).save()
    loads.select("source", "load_date", F.lit(attempt).alias("attempt")).coalesce(1).write.mode("append").parquet(f"{root}/published")
