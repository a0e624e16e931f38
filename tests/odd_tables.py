"""Generate small, schema-conformant tables that are dense in edge cases.

All data is synthetic, including the email addresses and corrupted payloads.
Values are sampled from small pools so that ties, duplicates, cycles and dangling references are common.
"""

import json
import random
import re
from datetime import datetime, timedelta

from tests.brute_force import key

FORMS = ["fA", "fa", "fB", "fC", "gone", "fresh"]
FIELDS = [f"q{i}" for i in range(18)]
NAMES = ["nps", "NPS", "uid", "stars", "group", "", None]
HIDDEN_NAMES = ["uid", "utm_source", "região", "q1"]
TYPES = ["nps", "opinion_scale", "nps", "rating", "long_text", "hidden", "group", None]

TEXTS = [
    None,
    "",
    " ",
    "null",
    "None",
    "true",
    "plain words",
    " padded ",
    'say "hi"',
    "back\\slash\\",
    "tab\there",
    "line\nbreak",
    "cr\rand\r\ncrlf",
    "zero\u200bwidth\u200b",
    "\u200b",
    "nul\x00\x1f\x7f",
    "ótimo 😑",
    "\ufeffbom\uffff",
    "\ue000",
    '{"a": "\\u001F", "b": 1.50}',
    "[1",
    "#comment",
    '"',
]
SCORES = [
    "0",
    "3",
    "6",
    "6.99",
    "7",
    "8",
    "8.5",
    "9",
    "10",
    "10",
    "42",
    "-1",
    " 9 ",
    "1e1",
    "+.5e1",
    "7.",
    "nan",
    "Infinity",
    "9d",
    "9,5",
    "9\n",
    "\t9",
    "٩",
    "",
    None,
]
CHOICES = [
    '{"a":"Web"}',
    '{"a":"App","b":"😑"}',
    '{"b":null}',
    '{"other":"x"}',
    '{ "c" : "" }',
    "{}",
    '{"a":"Web"} x',
    '{"a":',
    "[]",
    '["a"]',
    '"a"',
    "null",
    "7",
    "Web|App",
    "",
    None,
]
STORED_VALUES = {
    "number": SCORES,
    "choice": CHOICES,
    "choices": CHOICES,
    "hidden": ["u1", "u1", "u2", "u3", "U1", "a@x.example", "", None],
    "email": [
        "a@x.example",
        " A@X.example ",
        "É@x.example",
        "é@x.example",
        "b@x.example",
        " ",
        None,
    ],
    "boolean": ["True", "False", "true", "", None],
    "date": [
        "2024-02-29",
        "2023-02-29",
        "2024-03-01T10:00Z",
        "2024-3-1",
        "0000-01-01",
        " 2024-03-01",
        None,
    ],
    "text": TEXTS,
    None: TEXTS,
}

# Written verbatim into payloads as unquoted JSON number literals.
NUMERALS = [
    "3",
    "6",
    "7",
    "10",
    "-0",
    "6.50",
    "1e0",
    "2E+3",
    "0.0001",
    "12345678.5",
    "123456789012345678901",
]
BROKEN_PAYLOADS = [
    None,
    "",
    "<html>busy</html>",
    '{"code":"SLOW_DOWN"}',
    '{"items":null}',
    '{"items":[{"id":"cut',
    '{"items":[]} trailing',
    '{"items":[]},{"items":[]}',
    '[{"items":[]}]',
    "null",
    "1.5",
    "{'items':[]}",
]

# Just before the spring DST transition in New York.
_START = datetime(2024, 3, 10, 1, 30)
_OFFSETS = [
    0,
    0,
    1,
    59,
    1800,
    1801,
    3600,
    3601,
    80_999,
    81_000,
    200_000,
    -900_000,
    -3_000_000,
]


class _RandomGenerator(random.Random):
    def maybe(self, value, probability=0.8):
        return value if self.random() < probability else None

    def time(self):
        return _START + timedelta(seconds=self.choice(_OFFSETS))

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def patchy(self, **fields):
        """Return a dict in which each field may randomly be null or missing."""
        return {
            name: self.maybe(value, 0.94)
            for name, value in fields.items()
            if self.random() < 0.94
        }

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 6)
        self.shuffle(rows)
        return rows

    def payload(self, document):
        if self.random() < 0.15:
            return self.choice(BROKEN_PAYLOADS)
        text = json.dumps(
            document,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )
        return re.sub(r'"<numeral ([^>]+)>"', r"\1", text)

    def time_text(self):
        if self.random() < 0.12:
            return self.choice(
                ["", "pending", "2024-13-45T99:00:00Z", "2024-02-30T00:00:00Z"]
            )
        timestamp = self.time() + timedelta(days=self.choice([0, 0, 3, 4, 5]))
        return timestamp.isoformat() + self.choice(["Z", "Z", "-03:00", ".250+05:30"])


def _random_response(rng, response_id):
    return {
        "id": response_id,
        "form": rng.choice(FORMS[:5] + ["fA", "fA"]),
        "ip_address": rng.choice(["n1", "n1", "n1", "N1", "", None]),
        "landed": rng.maybe(rng.time(), 0.9),
        "submitted": rng.maybe(rng.time(), 0.7),
        "agent": rng.choice(TEXTS),
        "referer": rng.choice(
            [
                "https://a.example/x",
                "HTTP://A.example:80",
                "x://É.example?u=b://c",
                "a.example",
                "://",
                None,
            ]
        ),
    }


def _random_item(rng, item_id, position):
    return {
        "id": item_id,
        "parent_id": rng.maybe(rng.choice(FIELDS + ["lost"]), 0.3),
        "form": rng.choice(FORMS[:5] + ["fA", "fA"]),
        "position": position,
        "name": rng.choice(NAMES),
        "parent_name": rng.maybe(rng.choice(NAMES), 0.2),
        "type": rng.choice(TYPES),
        "title": rng.choice(TEXTS),
        "description": rng.choice(TEXTS),
    }


def _random_answer(rng, items, response_ids):
    item = rng.choice(items)
    response_id = rng.choice(response_ids)
    type_hint = rng.choice([*STORED_VALUES, *["number"] * 8, "hidden"])
    if type_hint == "hidden" and rng.random() < 0.7:
        item = items[0]
    form_id = item["form"] if rng.random() < 0.9 else rng.choice(FORMS)
    current_id = key(
        form_id
        + response_id
        + (item["name"] or "" if type_hint == "hidden" else item["id"])
    )
    return {
        "id": current_id if rng.random() < 0.6 else f"{rng.getrandbits(40):010x}",
        "form": form_id,
        "response": response_id,
        "sequence": rng.randint(0, 3),
        "field": item["id"] if rng.random() < 0.95 else "lost",
        "data_type_hint": type_hint,
        "answer": rng.choice(STORED_VALUES[type_hint]),
    }


def _random_near_duplicates(rng):
    """Generate submissions from one network with few answers each, so that some have identical content."""
    responses = [
        _random_response(rng, f"c{i}") | {"form": "fA", "ip_address": "n2"}
        for i in range(24)
    ]
    answers = [
        {
            "id": f"{response['id']}-{position}",
            "form": "fA",
            "response": response["id"],
            "sequence": position,
            "field": "q1",
            "data_type_hint": rng.choice(["text", "hidden", None]),
            "answer": rng.choice(["", "x", None]),
        }
        for response in responses
        for position in range(rng.randint(0, 3))
    ]
    return responses, answers


def _random_field(rng, depth=0):
    children = (
        {"fields": rng.some(lambda: _random_field(rng, depth + 1), 2)}
        if depth < 2
        else {}
    )
    properties = rng.patchy(description=rng.choice(TEXTS), **children)
    field = rng.patchy(
        id=rng.choice(FIELDS + ["n1", "n2", "n3"]),
        ref=rng.choice(NAMES),
        title=rng.choice(TEXTS),
        type=rng.choice(TYPES),
        properties=properties,
    )
    return rng.maybe(field, 0.95)


def _random_answer_element(rng):
    def random_number():
        return f"<numeral {rng.choice(NUMERALS)}>"

    def random_option_id():
        return rng.choice(["a", "b", "other", "😑\x1f", None])

    def random_text():
        return rng.choice(TEXTS)

    answer_type = rng.choice(
        [
            "number",
            "number",
            "number",
            "choice",
            "choices",
            "text",
            "boolean",
            "payment",
        ]
    )
    if answer_type == "choice":
        value = rng.patchy(
            id=random_option_id(),
            label=random_text(),
            other=rng.maybe(random_text(), 0.3),
        )
    elif answer_type == "choices":
        value = rng.patchy(
            ids=rng.some(random_option_id, 4),
            labels=rng.some(random_text, 4),
            other=rng.maybe(random_text(), 0.3),
        )
    elif answer_type == "number" and rng.random() < 0.8:
        value = random_number()
    else:
        nested = {
            "z": random_number(),
            "a": [random_text(), True, None, {"😑": random_number()}],
        }
        value = rng.choice(
            [
                random_text(),
                random_text(),
                "3",
                True,
                False,
                nested,
                [random_text(), random_number()],
                {},
            ]
        )
    field = rng.patchy(id=rng.choice(FIELDS + ["n1", "lost", "uid"]), ref="unused")
    return rng.maybe(
        rng.patchy(field=field, type=answer_type, **{answer_type: value}), 0.97
    )


def _random_response_item(rng):
    item = rng.patchy(
        response_id=rng.choice([f"r{rng.randint(50, 110)}", "R60"]),
        token=f"t{rng.randint(0, 5)}",
        landed_at=rng.time_text(),
        submitted_at=rng.time_text(),
        metadata=rng.patchy(
            user_agent=rng.choice(TEXTS), referer=rng.choice(TEXTS), network_id="n1"
        ),
        hidden={
            name: rng.choice(TEXTS)
            for name in rng.sample(HIDDEN_NAMES, rng.randint(0, 3))
        },
        answers=rng.maybe(rng.some(lambda: _random_answer_element(rng), 5)),
    )
    if rng.random() < 0.05:
        item |= {"submitted_at": "0001-01-01T00:00:00Z", "answers": None, "Token": None}
    return rng.maybe(item, 0.97)


def _random_replies(rng):
    def random_fetch_time():
        return datetime(2024, 3, rng.choice([22, 23, 24, 25]), 22, rng.randint(0, 1))

    def random_form():
        form = rng.patchy(
            id=rng.choice(["fA", "fa", "fB", "fresh", "nowhere"]),
            title=rng.choice(TEXTS),
            last_updated_at=rng.time_text(),
            _links=rng.patchy(display="https://forms.example/s"),
        )
        return rng.maybe(form, 0.95)

    def random_definition():
        return rng.patchy(
            workspace=rng.patchy(
                href=rng.choice(["https://api.example/spaces/abc123", "w😑"])
            ),
            hidden=rng.some(lambda: rng.maybe(rng.choice(HIDDEN_NAMES), 0.9), 5),
            fields=rng.some(lambda: _random_field(rng), 4),
        )

    def random_page_body():
        return rng.patchy(
            total_items=rng.randint(0, 9),
            items=rng.some(lambda: _random_response_item(rng), 5),
        )

    def random_response_page(page_id):
        request_id = rng.randint(0, 13)
        return {
            "page_id": page_id,
            "request_id": request_id,
            "form": FORMS[request_id // 2 % len(FORMS)],
            "completed": request_id % 2 == 0,
            "before_token": rng.maybe(f"t{rng.randint(0, 5)}"),
            "fetched_at": random_fetch_time(),
            "payload": rng.payload(random_page_body()),
        }

    tables = {
        "form_list_pages": [
            {
                "page_id": i,
                "fetched_at": random_fetch_time(),
                "payload": rng.payload({"items": rng.some(random_form, 6)}),
            }
            for i in range(12)
        ],
        "form_definitions": [
            {
                "fetch_id": i,
                "form": rng.choice(FORMS),
                "fetched_at": random_fetch_time(),
                "payload": rng.payload(random_definition()),
            }
            for i in range(24)
        ],
        "response_pages": [random_response_page(i) for i in range(150)],
    }
    return {name: rng.with_repeats(rows) for name, rows in tables.items()}


def _random_staged_rows(rng, rows, corruptible_columns):
    def maybe_corrupt(row):
        column = rng.choice(corruptible_columns)
        bad_values = (
            [None, -1]
            if column == "sequence"
            else [None, "é", "x" * 46, "😑" * 8, "", f"{row[column]} "]
        )
        return row | {column: rng.choice(bad_values)} if rng.random() < 0.3 else row

    return rng.with_repeats(
        [{"load_seq": i} | maybe_corrupt(row) for i, row in enumerate(rows)]
    )


def _random_key_change(rng, change_id):
    entity = rng.choice(["form", "item", "item", "response", "response", "unheard"])
    existing_ids = {"form": FORMS, "item": FIELDS}.get(
        entity, [f"r{i}" for i in range(14)]
    )
    candidate_ids = existing_ids + [f"new{i}" for i in range(len(existing_ids))]
    is_delete = rng.random() < (0.05 if entity == "form" else 0.15)
    return {
        "change_id": change_id,
        "entity": entity,
        "operation": "delete" if is_delete else "rekey",
        "old_id": rng.choice(candidate_ids),
        "new_id": rng.maybe(rng.choice(candidate_ids), 0.9),
    }


def generate(seed):
    """Generate rows for every table in a table folder, as lists of dicts keyed by table name."""
    rng = _RandomGenerator(seed)
    items = [
        _random_item(rng, item_id, position) for position, item_id in enumerate(FIELDS)
    ]
    items[0]["name"] = "uid"
    response_ids = [f"r{i}" for i in range(70)]
    near_duplicate_responses, near_duplicate_answers = _random_near_duplicates(rng)
    responses = [
        _random_response(rng, response_id) for response_id in response_ids[:62]
    ] + near_duplicate_responses
    sampled_answers = (_random_answer(rng, items, response_ids) for _ in range(900))
    answers = (
        list({answer["id"]: answer for answer in sampled_answers}.values())
        + near_duplicate_answers
    )
    new_responses = [
        _random_response(rng, rng.choice(response_ids[40:] + ["R50"]))
        for _ in range(60)
    ]
    new_answers = [
        _random_answer(rng, items[:4], response_ids[55:]) for _ in range(120)
    ]
    return {
        **_random_replies(rng),
        "forms": [
            {
                "id": form_id,
                "workspace": rng.choice(["w1", "", None]),
                "title": rng.choice(TEXTS),
            }
            for form_id in FORMS[:4]
        ],
        "form_items": items,
        "responses": responses,
        "answers": answers,
        "sync_log": [
            {"id": 3 * i, "timestamp": rng.maybe(rng.time())} for i in range(8)
        ],
        "staged_responses": _random_staged_rows(
            rng, new_responses + responses[:6], ["id", "form", "ip_address"]
        ),
        "staged_answers": _random_staged_rows(
            rng,
            new_answers + answers[:20],
            ["id", "form", "response", "sequence", "field", "data_type_hint"],
        ),
        "tracked_fields": rng.with_repeats(
            [
                {
                    "form_id": rng.maybe(rng.choice(FORMS)),
                    "field_name": rng.choice(NAMES),
                }
                for _ in range(30)
            ]
        ),
        "key_changes": rng.with_repeats(
            [_random_key_change(rng, i) for i in range(110)]
        ),
    }
