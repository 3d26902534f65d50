import json

from pyspark.sql import functions as F

from stratalake.jobs import refresh
from stratalake.plans.locations import  read_silver
from tests.helpers import DAY, listing


class MadeUpApi:
    """A made-up API for tests: per source its status, its total and its records."""

    def __init__(self, sources):
        self.sources = sources

    def meta(self, source):
        status, total, _ = self.sources[source]
        return status, json.dumps({"total": total} if total is not None else {})

    def page(self, source, page, per_page):
        records = self.sources[source][2]
        return (500, []) if records is None else (200, records[(page - 1) * per_page:page * per_page])


def texts(count, **values):
    return [json.dumps(listing(i, **values)) for i in range(count)]


def names(spark, sources):
    return spark.createDataFrame([(s,) for s in [*sources, *sources, None]], "source string")


def test_the_submitted_job_takes_its_load_date(spark, scratch):
    api = MadeUpApi({"good": (200, 2, texts(2)), "down": (503, 1, [])})
    job = ["--load-date", DAY.isoformat(), "--base", scratch, "--api", "unused", "--sources"]
    assert refresh.main([*job, "good", "down"], api) == 0
    assert refresh.main([*job, "down"], api) == 1
    assert spark.read.parquet(f"{scratch}/reports").where(F.col("load_date") == F.lit(DAY)).count() == 1
