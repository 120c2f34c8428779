"""Tests that reports stay exact when a skewed composite key is salted or spread across partitions."""

import random

import pytest

from staywise.operators.rows import literal_table
from staywise.plans.activity.funnel import user_journeys
from tests.support import write_snapshot


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory) -> str:
    """Write a skewed snapshot and return its path.

    One customer has two batches of duplicate subscriptions and most of the activity, all in a single week.
    One synthetic company has 20 duplicate accounts.
    """
    batch_dates = ["2025-01-01", "2025-01-03"]
    records = {
        "plans": [{"monthly_price_usd": price} for price in (10, 50, None)],
        "customers": [{"company_name": "Acme", "contact_email": "owner@acme.example"}]
        * 20
        + [{}],
        "team_members": [
            {"customer_id": i % 23, "email": "ada@acme.example"} for i in range(40)
        ],
        "subscriptions": [
            {
                "customer_id": 1 if i < 18 else 2,
                "plan_id": i % 4,
                "created_at": day,
                "start_date": day,
            }
            for i in range(20)
            for day in batch_dates
        ],
        "user_activity_logs": [
            {
                "customer_id": "1" if i % 10 else "2",
                "raw_timestamp": "2024-12-31",
                "session_duration_sec": i % 37 or None,
                "received_at": "2024-12-31" if i % 3 else "2025-01-02",
            }
            for i in range(300)
        ],
    }
    return write_snapshot(tmp_path_factory.mktemp("lopsided"), records)


def test_user_journeys_match_sequential_scan_at_any_event_density(strained):
    rng = random.Random(3)
    spans = [10, 10**4, 10**5, 10**7, 10**9, 10**10, 10**13] * 6
    events = [
        (user_id, rng.randrange(-span, span), rng.randint(1, 5))
        for user_id, span in enumerate(spans)
        for _ in range(rng.choice([4, 20, 500]))
    ]
    expected_journeys = {}
    for user_id, micros, stage in sorted(events):
        if stage == len(expected_journeys.get(user_id, [])) + 1:
            expected_journeys.setdefault(user_id, []).append((micros, stage))
    actual_df = user_journeys(
        literal_table(
            strained, events, "user_id bigint, micros bigint, stage_index int"
        )
    )
    assert dict(actual_df.collect()) == expected_journeys
