"""Bursts of a card, on rows whose order and gaps matter."""

import random
from datetime import datetime, timedelta

from fraudmart.streaming.bursts import card_bursts
from tests.helpers import valid_rows


def _found(spark, moments, **other):
    rows = [{"transaction_id": f"TXN_{i}", "timestamp": str(at), **other} for i, at in enumerate(moments)]
    found = card_bursts(valid_rows(spark, rows)).orderBy("first_at").collect()
    return [(r["first_at"], r["last_at"], r["transactions"], float(r["amount"]), r["fraud_rows"]) for r in found]


def test_gap_of_thirty_minutes_continues_a_burst_and_a_second_more_ends_it(spark):
    start = datetime(2024, 3, 1, 23, 45)
    at = [start + timedelta(minutes=m) for m in (0, 30, 60)]
    late = at[-1] + timedelta(minutes=30, seconds=1)
    # The last three share a time; the file delivers all in reverse order.
    assert _found(spark, [late, late, late, *reversed(at)], fraud_label=1) == [
        (at[0], at[-1], 3, 30.0, 3),
        (late, late, 3, 30.0, 3),
    ]
    assert _found(spark, [start, start + timedelta(minutes=31)]) == []


def test_bursts_equal_a_walk_through_time(spark):
    draw = random.Random(8)
    moments = [datetime(2024, 3, 30) + timedelta(seconds=draw.randrange(3 * 86400)) for _ in range(250)]
    expected, run = [], []
    for at in [*sorted(moments), datetime.max]:
        if run and at - run[-1] > timedelta(minutes=30):
            if len(run) > 1:
                expected.append((run[0], run[-1], len(run), 10.0 * len(run), 0))
            run = []
        run.append(at)
    assert _found(spark, moments) == expected
