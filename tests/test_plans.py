"""Physical plans: filters and columns reach the scan, no Python in the hot path,
records are parsed once, and no report sorts everything in one task."""

import contextlib
import io
import re

from stratalake.plans import brewery_history, bronze_checks, location_reports, subscriber_reports
from stratalake.plans.locations import default_run_time, latest_load_date, silver_locations
from stratalake.session import read_input


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_silver_pushes_the_load_date_and_prunes_columns(spark, data_root):
    records = read_input(spark, f"{data_root}/sf0.01", "brewery_records")
    day = latest_load_date(records)
    plan = formatted(silver_locations(records, day, default_run_time(day)))
    assert "EqualTo(load_date" in plan
    assert "ReadSchema: struct<load_date:date,record:string>" in plan
    assert plan.count("from_json(") == 1           # one parse per record
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_stay_in_the_jvm(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for df in [bronze_checks.run_validate_bronze_load(spark, tables),
               brewery_history.run_daily_brewery_counts(spark, tables),
               subscriber_reports.run_votes_by_user_country(spark, tables),
               subscriber_reports.run_user_vote_activity(spark, tables)]:
        plan = formatted(df)
        assert "EvalPython" not in plan
        assert "WholeStageCodegen" in plan or "AdaptiveSparkPlan" in plan


def test_landing_order_never_windows_a_whole_load(spark, data_root):
    plan = formatted(bronze_checks.run_validate_bronze_load(spark, f"{data_root}/sf0.01"))
    # Row numbers are taken per page; the only window over a whole load runs on per-page counts.
    assert "hashpartitioning(source" in plan
    assert "SinglePartition" not in plan


def test_top_k_takes_ordered_without_a_global_sort(spark, data_root):
    plan = formatted(location_reports.run_top_type_location_groups(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_votes_are_counted_per_user_and_genre_before_the_profile_join(spark, data_root):
    plan = formatted(subscriber_reports.run_votes_by_user_country(spark, f"{data_root}/sf0.01"))
    assert re.search(r"hashpartitioning\(user_id#\d+L?, genre#", plan)
