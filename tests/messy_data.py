"""Generate a small snapshot full of edge cases. All names, email addresses and malformed lines are synthetic.

Values are sampled from short lists so that ties, duplicates and boundary timestamps are common. To simulate skew,
one customer, user, subscription, domain and member email each account for about a third of their table's rows.
"""

import json
import random
from datetime import datetime, timedelta

from staywise.vocabulary import KEY_FEATURE, ONBOARDING_STAGES
from tests.support import at

HOT_ID = 7
CUSTOMER_IDS = [*range(1, 57), -3, 0, 2**40, 2**63 - 1]

_COMPANY_NAMES = [
    "Acme",
    "ACME",
    "acme ",
    "Acne",
    "Acme Ltd",
    "Acme Ltd.",
    "Büro 工房",
    "BÜRO 工房",
    "büro 工",
    "𝔸cme",
    "",
    "ab",
]
_COMPANY_NAMES += [
    "null",
    'Say "Hi", Inc.',
    "Two\nLines \\ Ltd",
    "Carriage\r\nReturn\r",
    " padded ",
    "#1",
    "x" * 300,
    None,
]
_EMAILS = [
    "a@Big.example",
    "b@small.example",
    " c@small.example ",
    "nobody",
    "d@@e",
    "f@small.example@g",
    "",
    None,
]
_MEMBER_EMAILS = [
    "Ada@x.example",
    " ada@x.example",
    "",
    None,
    *(f"m{n}@x.example" for n in range(70)),
]
_EVENT_TYPES = [
    *ONBOARDING_STAGES,
    *ONBOARDING_STAGES,
    KEY_FEATURE,
    "search",
    "search ",
    "Signup",
    "résumé",
    "",
    None,
]
_DURATIONS = [
    None,
    0.0,
    -0.0,
    -5.0,
    1.5,
    10.0,
    20.0,
    86399.0,
    86400.0,
    float("nan"),
    float("inf"),
]
_BOUNDARY_DATES = [
    "2024-09-30",
    "2024-12-01",
    "2024-12-31",
    "2025-01-01",
    "2025-01-30",
    "2025-03-01",
    "2025-04-01",
]
_MALFORMED_IDS = [
    None,
    "",
    " 7",
    "7 ",
    "7\n",
    "cus_7",
    "+7",
    "7.",
    "٧",
    "9223372036854775808",
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-02-30T10:00:00Z",
    "2025-01-01T24:00:00",
    "2025-01-01 10:00",
    "2025-1-1",
]
_MALFORMED_TIMESTAMPS += [
    " 2025-01-01",
    "2025-01-01\n",
    "17356896000000",
    "-5",
    "2025-01-01T10:00:00.1234567Z",
]
_MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "[]",
    '[{"a":1}]',
    "7",
    '{"a":',
    '{"a":1} more',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
]


class _RandomDataGenerator(random.Random):
    def mostly(self, value: object, *rare_values: object) -> object:
        return self.choice(rare_values) if self.random() < 0.08 else value

    def hot_or(self, hot_value: object, other_values: list) -> object:
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def customer(self) -> int | None:
        return self.mostly(self.hot_or(HOT_ID, CUSTOMER_IDS[5:]), None, 999)

    def customer_text(self) -> str | None:
        customer_id = self.mostly(
            self.hot_or(HOT_ID, CUSTOMER_IDS[:40] + CUSTOMER_IDS[-4:]), 999
        )
        return self.mostly(
            self.mostly(
                str(customer_id),
                f"{customer_id}.0",
                f"00{customer_id}",
                f"{customer_id}.9",
            ),
            *_MALFORMED_IDS,
        )

    def user(self) -> int | None:
        return self.mostly(
            self.hot_or(HOT_ID, [*range(1, 20), 63, 64, -1, -(2**63), 2**63 - 1]),
            0,
            None,
        )

    def instant(self) -> datetime | None:
        if self.random() < 0.4:
            return at(self.choice(_BOUNDARY_DATES)) + timedelta(
                microseconds=self.choice([-1, 0, 0, 1])
            )
        return self.mostly(
            at("2025-04-20") - timedelta(hours=12 * int(self.triangular(0, 1000, 0))),
            None,
        )

    def time_text(self) -> str | None:
        base_date = at(
            self.mostly(
                self.choice(["2024-12-20", "2024-12-20", "2025-03-15"]),
                "1970-01-01",
                "2024-09-25",
            )
        )
        event_time = base_date + timedelta(
            days=self.randrange(18),
            seconds=self.choice([0, 0, 1, 100, 299.5, 300, 86399.999]),
        )
        timestamp_strings = [
            event_time.isoformat(),
            event_time.strftime("%Y-%m-%d"),
            event_time.strftime("%Y-%m-%d %H:%M:%S"),
            event_time.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            (event_time - timedelta(hours=8)).strftime("%Y-%m-%dT%H:%M:%S-08:00"),
            (event_time + timedelta(hours=5.5)).strftime("%Y-%m-%d %H:%M:%S.5+05:30"),
            str(int(event_time.timestamp() * 1000)),
        ]
        return self.mostly(self.choice(timestamp_strings), *_MALFORMED_TIMESTAMPS)

    def duration(self) -> float | None:
        return self.choice([self.choice(_DURATIONS), round(self.uniform(0, 500), 2)])

    def subscription(self) -> dict:
        created_at = self.instant()
        start_date = self.mostly((created_at or at("2024-06-30")).date(), None)
        end_date = start_date and start_date + timedelta(
            days=self.choice([-40, 0, 1, 30, 31, 200])
        )
        return {
            "customer_id": self.customer(),
            "plan_id": self.mostly(self.randrange(1, 9), None, 99),
            "status": self.choice(
                ["active", "active", "active", "Active", "cancelled", None]
            ),
            "created_at": created_at,
            "start_date": start_date,
            "end_date": self.choice([None, None, end_date]),
        }

    def document_line(self) -> str:
        ids = [
            7,
            7.0,
            "7",
            "007",
            7.5,
            -3,
            "-3",
            "unknown",
            "",
            2**63 - 1,
            2**63,
            True,
            None,
            [7],
            {"n": 7},
        ]
        durations = [12, 1.5, "12.5", "-3", "n/a", 86400, 1e-7, True, None]
        fields = {
            "_id": self.mostly(
                {"$oid": f"{self.randrange(40):024x}"}, "plain", {"$oid": 5}
            ),
            **{
                name: self.choice(ids)
                for name in (
                    "customer_id",
                    "customerId",
                    "member_id",
                    "userId",
                    "user_id",
                )
            },
            "event_type": self.choice(["login", 'quo"te\n', "工房", 5, None]),
            "timestamp": self.choice(
                [
                    self.time_text(),
                    {"$date": self.time_text()},
                    1735689600000,
                    {"$date": 5},
                    1.5,
                ]
            ),
            **{
                name: self.choice(durations)
                for name in ("session_duration_sec", "session_duration")
            },
            "plan_tier": self.choice(["free", None, ["pro"]]),
            "Plan_Tier": "decoy",
        }
        document = json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.7}
        )
        return self.hot_or(
            '{"event_type": "login"}', [document] * 30 + [" {} ", *_MALFORMED_LINES]
        )


def generate_messy_records(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    plans = [
        ("Free", "free", 0),
        ("Basic", "starter", 10),
        ("Pro", "pro", 50),
        ("Pro", "pro", 75.5),
    ]
    plans += [
        ("Max", "enterprise", 300),
        ("Custom", "enterprise", None),
        ("Pilot", None, 50),
        (None, "pro", 20),
    ]
    events = [
        {
            "event_id": event_id,
            "user_id": rng.user(),
            "customer_id": rng.customer_text(),
            "event_type": rng.choice(_EVENT_TYPES),
            "raw_timestamp": rng.time_text(),
            "session_duration": rng.duration(),
            "client_info": rng.mostly(
                {
                    "device": rng.choice(["phone", None]),
                    "page_path": rng.choice(["/a", "/a?x?y", "/B", "?", None]),
                },
                None,
            ),
            "received_at": rng.instant() or at("2025-03-01"),
        }
        for event_id in range(700)
    ]
    changes = [
        {
            "change_id": change_id,
            "change_kind": rng.choice(
                ["insert", "update", "update", "delete", "Delete"]
            ),
            "changed_at": at("2025-04-01") + timedelta(days=rng.randrange(14)),
            "subscription_id": rng.hot_or(HOT_ID, list(range(190, 230))),
            **rng.subscription(),
            "plan_id": rng.choice([1, 1, 1, None]),
        }
        for change_id in range(-5, 500)
    ]
    return {
        "plans": [
            dict(
                zip(("plan_name", "plan_tier", "monthly_price_usd"), plan, strict=True)
            )
            for plan in plans
        ],
        "customers": [
            {
                "customer_id": customer_id,
                "company_name": rng.hot_or("Acme", _COMPANY_NAMES),
                "contact_email": rng.hot_or("someone@big.example", _EMAILS),
                "churned_at": rng.choice([None, rng.instant()]),
            }
            for customer_id in CUSTOMER_IDS
        ],
        "subscriptions": [rng.subscription() for _ in range(210)],
        "billing_invoices": [
            {
                "subscription_id": rng.mostly(
                    rng.hot_or(HOT_ID, list(range(1, 200))), None, 999
                ),
                "invoice_date": rng.mostly(
                    (rng.instant() or at("2023-01-31")).date(), None
                ),
                "total_usd": rng.choice([0, 0, 10, 10, -10, 33.33, 1000.01, None]),
            }
            for _ in range(500)
        ],
        "support_tickets": [
            {"customer_id": rng.customer(), "created_at": rng.instant()}
            for _ in range(1500)
        ],
        "team_members": [
            {
                "customer_id": rng.customer(),
                "email": rng.hot_or("ada@x.example", _MEMBER_EMAILS),
            }
            for _ in range(160)
        ],
        "user_activity_logs": [
            {
                "customer_id": rng.choice(
                    [None, rng.customer_text(), rng.customer_text()]
                ),
                "customerid": rng.choice([None, rng.customer_text()]),
                "member_id": rng.choice([None, rng.user(), rng.user()]),
                "userid": rng.user(),
                "raw_timestamp": rng.time_text(),
                "event_type": rng.choice(_EVENT_TYPES),
                "session_duration_sec": rng.duration(),
                "plan_tier": rng.choice(["free", "free", "Free", "pro", None]),
                "received_at": rng.choice(
                    [
                        at("2024-12-25 01:00"),
                        at("2024-12-31 23:59:59"),
                        at("2025-01-01"),
                    ]
                ),
            }
            for _ in range(1500)
        ],
        "product_events": events + rng.sample(events, 40) + [events[0]] * 300,
        "document_exports": [
            {
                "file_name": f"{collection}-{part}.jsonl",
                "line_no": line_no,
                "collection_name": collection,
            }
            | {"line_text": rng.document_line()}
            for collection in ("user_activity_logs", "product_events")
            for part in range(2)
            for line_no in range(1, 101)
        ],
        "subscription_changes": rng.sample(changes + changes[:20], len(changes) + 20),
    }
