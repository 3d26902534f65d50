"""Raw brewery records: API totals, landing order and file assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratalake.contract import FILE_RECORDS, PAGE_SIZE
from stratalake.functions.jsonfields import json_number_field

PAIR = ("source", "load_date")


def meta_totals(api_meta: DataFrame) -> DataFrame:
    """The listing total that planned each (source, load_date) extract.

    Uses the latest status-200 ``/meta`` reply by ``requested_at``; ``total``
    is a JSON number or numeric string, NULL when that reply lacks it.
    One row per pair that has a status-200 reply.
    """
    ok = api_meta.where(F.col("status") == 200)
    latest = ok.groupBy(*PAIR).agg(
        F.max_by("body", "requested_at").alias("body"))
    return latest.select(*PAIR, json_number_field("body", "total").alias("total"))


def planned_pages(totals: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per (source, load_date, page) for pages 1..ceil(total / page_size)."""
    n_pages = F.ceil(F.col("total") / F.lit(page_size)).cast("int")
    return (totals.where(F.col("total") > 0)
            .select(*PAIR, F.explode(F.sequence(F.lit(1), n_pages)).alias("page")))


def landing_order(records: DataFrame) -> DataFrame:
    """Add ``ordinal``: the 0-based position of each row in its (source, load_date)
    extract, ordered by page, pos and fetched_at, repeats kept.

    Computed in two levels so no task ever holds a whole extract: rows are
    numbered within their page, and each page's offset is a running sum over
    the per-page counts (one row per page, a hundredth of the data).
    """
    page_key = [*PAIR, "page"]
    in_page = Window.partitionBy(*page_key).orderBy("pos", "fetched_at")
    page_counts = records.groupBy(*page_key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*PAIR).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = page_counts.select(
        *page_key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = records.withColumn("_rn", F.row_number().over(in_page) - 1)
    return (numbered.join(offsets, page_key)
            .withColumn("ordinal", (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_offset", "_rn"))


def file_name_for(load_date, file_no) -> F.Column:
    """PART_<n>_AT_<yyyy_mm_dd>.json for a load date and 1-based file number."""
    return F.format_string("PART_%d_AT_%s.json", file_no, F.date_format(load_date, "yyyy_MM_dd"))


def assign_files(records: DataFrame, file_records: int = FILE_RECORDS) -> DataFrame:
    """Place each raw row in its landed bronze file.

    Adds ``file_no`` (1-based), ``file_name`` and ``record_index`` (0-based in
    the file): the i-th row of an extract goes to file i div 1000 + 1 at index
    i mod 1000, so every file but the last holds exactly ``file_records`` rows.
    """
    ordered = landing_order(records)
    file_no = (F.floor(F.col("ordinal") / F.lit(file_records)) + 1).cast("int")
    return (ordered
            .withColumn("file_no", file_no)
            .withColumn("file_name", file_name_for(F.col("load_date"), F.col("file_no")))
            .withColumn("record_index", (F.col("ordinal") % F.lit(file_records)).cast("int")))
