"""The type classifier learns a made-up name-to-type rule and scores untyped listings."""

import json
import random

from stratalake.ml import type_classifier as C
from tests.helpers import RECORDS_SCHEMA, listing, rows_for

WORD_FOR_TYPE = {"micro": "Micro", "brewpub": "Pub", "nano": "Tiny", "regional": "Region"}


def test_learns_name_signal_and_scores_missing(spark):
    rnd = random.Random(3)
    records = []
    for i in range(600):
        kind = rnd.choice(sorted(WORD_FOR_TYPE))
        records.append(listing(i, name=f"{rnd.choice(['Oak', 'Elm', 'Ash'])} {WORD_FOR_TYPE[kind]} Works",
                               brewery_type=kind))
    for i in range(600, 605):
        records.append(listing(i, name="Ash Tiny Works", brewery_type=None))
    recs = spark.createDataFrame(rows_for(records), RECORDS_SCHEMA)
    scored, accuracy = C.score_missing_types(recs)
    assert accuracy > 0.9
    got = {r["id"]: r["predicted_type"] for r in scored.collect()}
    assert got == {f"id-{i}": "nano" for i in range(600, 605)}
