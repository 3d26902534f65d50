"""JSON expressions over raw record text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

from stratalake.contract import CONTRACT_FIELDS

# Every contract key read as text.  A string-typed field keeps a JSON string as
# is and turns a number or object into its compact JSON text.
CONTRACT_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in CONTRACT_FIELDS])

# Only the name is read, so an odd ``id`` value cannot spoil the element.
_ONE_GENRE_SCHEMA = T.StructType([T.StructField("name", T.StringType())])
GENRE_SCHEMA = T.ArrayType(_ONE_GENRE_SCHEMA)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contract_struct(record: Column | str) -> Column:
    """Parse a raw record once into a struct of the 16 contract fields as text.

    NULL when the text is not exactly one JSON object: truncated or single-quoted
    text, ``NaN`` values, text after the object, ``null``, ``42``, ``"x"``, arrays.
    The record is read as the only element of an array, since a parser that
    reads a lone value stops at its end and misses what follows.
    """
    one = F.from_json(F.concat(F.lit("["), _c(record), F.lit("]")), T.ArrayType(CONTRACT_SCHEMA),
                      {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Named through a lambda, so that asking for its size does not parse the text again.
    return F.get(F.transform(F.array(one), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))


def first_json_name(c: Column | str) -> Column:
    """Name of the first element of a JSON array of {id, name} objects.

    Single-quoted JSON and a lone object are accepted.  Empty arrays, unreadable
    text, elements without a name and NULL all give NULL.
    """
    text = F.trim(_c(c))
    opts = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}
    as_array = F.get(F.from_json(text, GENRE_SCHEMA, opts), 0)["name"]
    as_object = F.from_json(text, _ONE_GENRE_SCHEMA, opts)["name"]
    return F.when(text.startswith("["), as_array) \
        .when(text.startswith("{"), as_object)


def json_number_field(c: Column | str, field: str) -> Column:
    """A top-level field that is a JSON number or numeric string, as bigint.

    A missing field, or text that is not a whole number, gives NULL.
    """
    raw = F.get_json_object(_c(c), f"$.{field}")
    exact = F.trim(raw).try_cast("decimal(38,12)")
    return F.coalesce(F.when(exact == F.floor(exact), exact.try_cast("bigint")), F.when(F.rlike(F.trim(raw), F.lit(r"^[+-]?\d+$")), F.trim(raw).try_cast("bigint")))


def release_year(c: Column | str) -> Column:
    """Text before the first '-', the whole text when there is none; NULL stays NULL."""
    return F.substring_index(_c(c), "-", 1)
