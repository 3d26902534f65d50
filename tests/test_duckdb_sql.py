"""Each job with a DuckDB SQL file beside it returns the same bag of rows as that SQL over the same tables."""

import os
from pathlib import Path

import duckdb
import pytest

import stratalake.plans
from stratalake.plans import (
    brewery_history, bronze_checks, layer_jobs, location_reports, locations, silver_loss, subscriber_reports, title_recommendations,
)
from stratalake.streaming import jobs as stream_jobs
from tests.conftest import as_bag

SQL_DIR = Path(stratalake.plans.__file__).parent
MODULES = [location_reports, locations, bronze_checks, brewery_history, subscriber_reports,
           layer_jobs, silver_loss, stream_jobs, title_recommendations]
TABLES = ["brewery_records", "api_meta", "users", "subscriptions", "credit_cards", "movies"]


def job_for(name):
    for module in MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    return None


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if job_for(p.stem) is not None)


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_duckdb_sql(spark, data_root, name, folder):
    """At sf0.01 and, when present, on the small tables with nulls and repeated rows and keys."""
    tables_dir = f"{data_root}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    columns, expected = duckdb_rows(tables_dir, (SQL_DIR / f"{name}.sql").read_text())
    got = job_for(name)(spark, tables_dir).select(*columns).collect()
    assert as_bag(got) == as_bag(expected)
