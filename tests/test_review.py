"""The review lists planted mistakes and leaves ordinary estimates alone (all rows made up)."""

import datetime as dt

from tidemark.plans.review import suspicious_estimate_review
from tidemark.sources.tables import PARCEL_DIM_SCHEMA, PARCEL_FACT_UPDATES_SCHEMA, PARCEL_FACTS_SCHEMA


def test_planted_mistakes_are_listed_worst_first(spark):
    day = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    values = {k: (2.0 + k % 3, 1.0 + k % 2, 1.0) for k in range(1, 200)}
    facts = [(k, 2024, 2024, f"53033{k}", *v) for k, v in values.items()]
    wrong = {7: (2.5, 61.0, 1.0), 8: (40.0, 1.0, 1.0), 9: (2.0, 1.0, 3.0), 10: (None, None, None)}
    updates = [
        (k, "b", day, day, "upsert", k, 2025, 2025, f"53033{k}", *wrong.get(k, v)) for k, v in [*values.items(), (0, (900.0, 900.0, 1.0))]
    ]
    dim = [(k, k, 2018, "King", "Town", None, None, "Homes") for k in values]
    found = suspicious_estimate_review(
        spark.createDataFrame(updates, PARCEL_FACT_UPDATES_SCHEMA), spark.createDataFrame(facts, PARCEL_FACTS_SCHEMA),
        spark.createDataFrame(dim, PARCEL_DIM_SCHEMA),
    ).orderBy("rank").collect()
    assert [(r.parcel_id, r.reasons) for r in found] == [
        (7, "change in homes"), (8, "people per household"), (9, "impossible values"),
    ]
