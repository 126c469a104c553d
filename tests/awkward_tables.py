"""Small, low-cardinality test tables with frequent ties, duplicates and boundary cases.

All phone numbers, names and messages are synthetic, and the malformed JSON is intentional.
"""

import json
import random
from datetime import datetime, timedelta

HOT_PHONE = "+15550000004"
PHONES = [
    *[HOT_PHONE] * 9,
    *[
        "10010",
        "+110010",
        "5550000004",
        "(555) 000-0004",
        "1 555-000-0005",
        "+15550000005",
    ],
    *["+15550000006", "+15550000007 ", "+15550000007", "10010\n"],
    *["ab", "+1ab", "+1", "", None, "ÅSA"],
]
LOW_VOLUME_PHONES = [f"+1555000010{digit}" for digit in range(10)]
NAMES = ["Ada", "ada ", " ADA", "Bo", "Cy", "", " ", None, "Éva", "éva", "\uffff", "😀"]
TEXTS = [
    *["ok"] * 3,
    *[
        None,
        "",
        " ",
        "the INVOICE is due",
        "ınvoice",
        "invoices\r\n",
        "x" * 50,
        "😀" * 51,
    ],
    *[
        'say "hi", \\u001F \\',
        "\x00\x0b\x1f\x7f",
        "NULL",
        "\\N",
        "100%s {}",
        " Stop",
        "stop\n",
    ],
]
MESSAGE_IDS = [None, "", "unknown", "unknown", *(f"m{index}" for index in range(12))]
# DST edge cases in New York: 2024-03-10 02:30 does not exist, and 2023-11-05 01:30 is ambiguous.
BASE_TIMES = [
    datetime(2023, 11, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31),
]
OFFSETS = [timedelta(seconds=seconds) for seconds in (0, 0, 30, 300, 1800, 3600, 86400)]
TICK = timedelta(microseconds=1)
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '"ok"',
    "{",
    "{'id':'m1'}",
    '{"id":"m1"} x',
    "<html>",
]
BODIES = [
    *['{"id":null}', '{"id":""}', '{"id":7}'],
    *['{"ID":"m1"}', '{"a":{"id":"m1"}}', ' {"id":"m2"}\n'],
]
EVENT_TYPES = [
    *["sms:received", "sms:sent", "sms:delivered", "sms:failed"] * 3,
    "SMS:SENT",
    None,
]
TOOLS = [
    *["send_sms", "get_conversations", "get_thread", "mark_read", "get_unread"] * 4,
    "x",
    None,
]
LIMITS = [0, 1, 2, 3, 3, 10.0, 10_000_000_000, 2.5, -1, "2", None, True]


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    requests = [generator.send_request(request_id) for request_id in range(150)]
    tables = {
        "messages": generator.with_copies([generator.message() for _ in range(300)]),
        "contacts": generator.with_copies(
            [(generator.phone(), generator.choice(NAMES)) for _ in range(16)]
        ),
        "send_requests": generator.with_copies(requests[5:]),
        "receipts": generator.with_copies(
            [generator.receipt(request) for request in requests[:-15]]
        ),
        "read_requests": generator.with_copies(
            [(generator.phone(), generator.time()) for _ in range(12)]
        ),
        "thread_requests": [
            (generator.phone(), generator.choice([None, -1, 0, 2, 70]))
            for _ in range(30)
        ],
        "tool_calls": [generator.tool_call(call_id) for call_id in range(150)],
        "gateway_events": generator.with_copies(
            [generator.event(event_id) for event_id in range(150)]
        ),
        "sender_labels": [
            (generator.phone() or "", generator.choice(["person", "spam"]))
            for _ in range(20)
        ],
    }
    call_receipts = [generator.receipt(call[:2]) for call in tables["tool_calls"][10:]]
    return tables | {"call_receipts": generator.with_copies(call_receipts)}


class _RowGenerator(random.Random):
    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def sometimes(self, rare_value, default_value, rate=0.1):
        return rare_value if self.random() < rate else default_value

    def phone(self):
        return self.choice(self.sometimes(LOW_VOLUME_PHONES, PHONES))

    def delay(self):
        return self.choice(OFFSETS) + self.choice([-1, 0, 0, 0, 1]) * TICK

    def time(self):
        return self.choice(BASE_TIMES) + self.delay()

    def json_text(self, fields):
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() > 0.08
        }
        return self.sometimes(self.choice(MALFORMED_JSON), json.dumps(sampled_fields))

    def message(self):
        direction = self.choice(["incoming", "incoming", "incoming", "outgoing"])
        read_at = self.sometimes(self.time(), None, rate=0.4)
        return (
            self.choice(MESSAGE_IDS),
            self.sometimes(self.choice([None, "Incoming", "outgoing "]), direction),
            self.phone(),
            self.choice(TEXTS),
            self.sometimes(
                self.choice([None, None, datetime(1969, 12, 31, 23, 59)]), self.time()
            ),
            read_at,
            self.sometimes(self.choice(["read", "received", None]), read_at and "read"),
            self.choice(["phone", "import", None]),
        )

    def send_request(self, request_id):
        approved = self.sometimes(self.choice([False, None]), True, rate=0.25)
        text = self.sometimes("ok", self.choice(TEXTS), rate=0.5)
        return request_id, self.phone(), text, approved, self.time()

    def receipt(self, request):
        default_body = json.dumps({"id": self.choice([*MESSAGE_IDS, "g1", "g2"])})
        return (
            request[0],
            self.choice([200, 202, 202, 202, 202, 299, 199, 300, 500, 500, 503, 503]),
            self.choice([None, "", "Busy"]),
            self.sometimes(
                self.choice(MALFORMED_JSON + BODIES), default_body, rate=0.4
            ),
            request[-1] + self.delay(),
        )

    def tool_call(self, call_id):
        arguments = {
            "phone": self.sometimes(7, self.phone(), rate=0.05),
            "message": self.choice(TEXTS),
            "user_approved": self.choice([True, True, True, True, False, "true"]),
            self.choice(["limit", "limit", "Limit"]): self.choice(LIMITS),
        }
        return call_id, self.time(), self.choice(TOOLS), self.json_text(arguments)

    def event(self, event_id):
        payload = {
            "messageId": self.choice([*MESSAGE_IDS, "g1", "g2", "g3", 7]),
            "phoneNumber": self.sometimes(7, self.phone()),
            "message": self.sometimes(7, self.choice(TEXTS)),
            "reason": self.choice(["no signal", None, 7]),
        }
        occurred_at = self.sometimes(None, self.time())
        return (
            event_id,
            self.choice(EVENT_TYPES),
            occurred_at,
            self.time(),
            self.json_text(payload),
        )
