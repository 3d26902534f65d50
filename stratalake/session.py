"""Session helpers: where jobs may write scratch tables, and how they read inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need intermediate tables write them below this folder, which a
    cluster places on shared storage.  It is an error to run without one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/stratalake/{job}/{uuid.uuid4().hex}"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser accept an object that repeats a key; its last value counts.

    Such an object is valid JSON.  The parser reads this setting when a query runs, so it
    stays on for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``stratalake`` importable in the Python workers of this application.

    Python data sources and pandas functions defined in the package are pickled
    by reference, so workers must import it.  When the package is not installed
    on the cluster, it is zipped once into the shared folder and added with
    ``addPyFile`` (the programmatic form of ``--py-files``).
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import io
    import os
    import zipfile

    import stratalake
    from stratalake.sinks.landing import filesystem_for

    package_dir = os.path.dirname(os.path.abspath(stratalake.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("stratalake", os.path.relpath(full, package_dir)))
    archive = f"{run_dir(spark, 'package')}/stratalake.zip"
    filesystem, path = filesystem_for(archive)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
