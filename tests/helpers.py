"""Builders of small made-up brewery extracts for tests."""

import datetime as dt
import json

from stratalake.contract import CONTRACT_FIELDS

DAY = dt.date(2026, 11, 1)
FETCHED = dt.datetime(2026, 11, 1, 2, 0, tzinfo=dt.timezone.utc)

RECORDS_SCHEMA = "source string, load_date date, page int, pos int, fetched_at timestamp, record string"
META_SCHEMA = "source string, load_date date, requested_at timestamp, status int, body string"


def listing(i: int, **overrides) -> dict:
    """A made-up listing that keeps the 16-field contract."""
    rec = {k: f"{k}-{i}" for k in CONTRACT_FIELDS}
    rec.update(id=f"id-{i}", country="Peber", city="Rineld", state="Zuquaost",
               latitude="45,5", longitude=" 12.5 ", brewery_type="micro")
    rec.update(overrides)
    return rec


def rows_for(records: list, source="s1", day=DAY, page_size=100, fetched=FETCHED):
    """Raw rows for a list of records (dicts are serialized, strings kept as given)."""
    out = []
    for i, rec in enumerate(records):
        text = rec if isinstance(rec, str) else json.dumps(rec)
        out.append((source, day, i // page_size + 1, i % page_size, fetched, text))
    return out


def meta_for(total, source="s1", day=DAY, status=200):
    body = json.dumps({"per_page": 100} if total is None else {"total": total, "page": 1, "per_page": 100})
    return [(source, day, dt.datetime(2026, 11, 1, 1, 0, tzinfo=dt.timezone.utc), status, body)]
