"""Drift of features against a count by hand."""

import random
from decimal import Decimal

import pytest

from fraudmart.plans import drift, model
from fraudmart.plans.export import model_dataset


def _by_hand(rows, name):
    sides = [[r[name] for r in rows if r["late"] == late] for late in (False, True)]
    old, new = ([v for v in side if v is not None] for side in sides)
    nulls = [1 - len(kept) / len(side) if side else None for kept, side in zip((old, new), sides, strict=True)]
    unseen = sum(v not in set(old) for v in new)
    if not old or not new:
        return *nulls, unseen, None
    values = set(old) | set(new)
    if name in model.NUMERIC_FEATURES:
        distance = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in values)
    else:
        distance = sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in values) / 2
    return *nulls, unseen, distance


@pytest.mark.parametrize("sides", [(False, True), (False,), (True,), ()])
def test_drift_equals_a_count_by_hand(spark, small_dir, sides):
    draw = random.Random(3)
    schema = model_dataset(spark, small_dir).select(*model.FEATURES).schema.add("late", "boolean")
    kinds = {f.name: f.dataType.typeName() for f in schema.fields}

    def value(name, late):
        if draw.random() < 0.2 or name == "hour" or (name == "day" and late):
            return None
        n = draw.randrange(3 * late, 12)
        return {"string": f"v{n}", "boolean": n > 5, "decimal": Decimal(n) / 4}.get(kinds[name], n)

    rows = [{**{c: value(c, late) for c in model.FEATURES}, "late": late} for late in sides for _ in range(60 + 30 * late)]
    data = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    found = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(data, "late").collect()}
    assert set(found) == set(model.FEATURES)
    for name in model.FEATURES:
        assert found[name] == pytest.approx(_by_hand(rows, name)), name
