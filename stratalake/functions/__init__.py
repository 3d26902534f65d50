"""Column -> Column expressions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from stratalake.functions.text import join_text_parts, normalize_text
from stratalake.functions.numeric import coordinate, lenient_double, parse_decimal_comma, range_guard
from stratalake.functions.jsonfields import (
    contract_struct, first_json_name, json_number_field, release_year,
)
from stratalake.functions.plan_rules import (
    plan_importance, plan_price, register_plan_functions,
)
from stratalake.functions.timefn import elapsed_seconds, utc_date, utc_text_timestamp

__all__ = [
    "contract_struct", "coordinate", "elapsed_seconds", "first_json_name",
    "join_text_parts", "json_number_field", "lenient_double", "normalize_text",
    "parse_decimal_comma", "plan_importance", "plan_price", "range_guard",
    "register_plan_functions", "release_year", "utc_date", "utc_text_timestamp",
]
