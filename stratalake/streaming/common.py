"""Stream sources, idempotent keyed sinks and run helpers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_files(spark: SparkSession, folder: str, file_glob: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Parquet files matching ``file_glob`` in ``folder`` as a stream, oldest files first.

    A match may also be a folder of part files, as large tables are stored.  The
    schema comes from the files themselves (a footer read), since streaming
    sources need it up front.
    """
    stream = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    try:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
        return stream.schema(schema).option("pathGlobFilter", file_glob).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":       # no file of that name: a folder
            raise
    path = f"{folder.rstrip('/')}/{file_glob}"
    return stream.schema(spark.read.parquet(path).schema).parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to drain its input; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchTable:
    """A table fed by ``foreachBatch``: each micro-batch lands in ``batch_id=<n>``.

    Replaying a batch after a restart overwrites the same folder, so the
    table holds every batch exactly once.  Readers merge on read: for a keyed
    table the row from the highest batch wins.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read_all(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def read_latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Current row per key (the latest batch's version)."""
        df = self.read_all(spark)
        cols = [c for c in df.columns if c != "batch_id"]
        values = [c for c in cols if c not in keys]
        latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*keys, "_v.*").select(*cols)
