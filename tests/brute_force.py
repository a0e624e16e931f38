"""A brute-force reference implementation of flattening and loading, for results that SQL can't express."""

import base64
import hashlib
import json
import re
from datetime import datetime
from types import SimpleNamespace

EPOCH = datetime(1970, 1, 1)


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def key(text):
    return base64.b85encode(hashlib.shake_256(text.encode()).digest(20)).decode()


def short_hash(text):
    return hashlib.shake_256(text.encode()).hexdigest(5)


def get_nested(value, *path):
    for segment in path:
        value = value.get(segment) if isinstance(value, dict) else None
    return value


def parse_json(payload):
    try:
        return json.loads(payload, parse_float=RawJsonNumber, parse_int=RawJsonNumber)
    except (TypeError, ValueError):
        return None


def parse_timestamp(text):
    try:
        return datetime.fromisoformat(re.sub(r"(Z|[+-]\d\d:\d\d)$", "", text))
    except (TypeError, ValueError):
        return None


def compact(value):
    if isinstance(value, RawJsonNumber):
        return str.__str__(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(member)}" for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def deduplicate_by_id(rows):
    rows_by_id = {}
    for row in rows:
        rows_by_id.setdefault(row["id"], row)
    return list(rows_by_id.values())


def explode_page_items(pages):
    """Yield ``(page, index, item)`` for each item, after deduplicating pages by ID."""
    for page in {page["page_id"]: page for page in pages}.values():
        for index, item in enumerate(
            get_nested(parse_json(page["payload"]), "items") or []
        ):
            yield page, index, item or {}


def current_definitions(definitions):
    ordered = sorted(definitions, key=lambda row: (row["fetched_at"], row["fetch_id"]))
    parsed = ((row["form"], parse_json(row["payload"])) for row in ordered)
    return {
        form: document
        for form, document in parsed
        if get_nested(document, "workspace", "href") is not None
    }


def forms(list_pages, definitions):
    current = current_definitions(definitions)
    listings = sorted(
        explode_page_items(list_pages),
        key=lambda x: (x[0]["fetched_at"], x[0]["page_id"], -x[1]),
        reverse=True,
    )
    return deduplicate_by_id(
        {
            "id": item["id"],
            "workspace": (
                current[item["id"]]["workspace"]["href"][-6:]
                if item["id"] in current
                else None
            ),
            "updated": parse_timestamp(item.get("last_updated_at")),
            "url": get_nested(item, "_links", "display"),
            "title": item.get("title"),
            "description": None,
        }
        for _, _, item in listings
        if item.get("id") is not None
    )


def form_items(definitions, hash_fn=key):
    def flatten_fields(form, document):
        for name in document.get("hidden") or []:
            hidden_id = None if name is None else hash_fn(f"{form}hidden{name}")
            yield {"id": hidden_id, "ref": name, "title": name, "type": "hidden"}, None
        for field in document.get("fields") or []:
            yield field, None
            yield from (
                (child, field)
                for child in get_nested(field, "properties", "fields") or []
            )

    return deduplicate_by_id(
        {
            "id": field["id"],
            "parent_id": get_nested(parent, "id"),
            "form": form,
            "position": position,
            "name": field.get("ref"),
            "parent_name": get_nested(parent, "ref"),
            "type": field.get("type"),
            "title": field.get("title"),
            "description": get_nested(field, "properties", "description"),
        }
        for form, document in sorted(current_definitions(definitions).items())
        for position, (field, parent) in enumerate(flatten_fields(form, document))
        if get_nested(field, "id") is not None
    )


def copies(pages):
    """Return every fetched copy of each response, in deduplication priority order."""
    response_copies = [
        SimpleNamespace(
            **page,
            index=index,
            item=item,
            id=item["response_id"],
            landed=parse_timestamp(item.get("landed_at")),
            stated=parse_timestamp(item.get("submitted_at")),
            submitted=(
                None
                if item.get("answers", []) is None
                else parse_timestamp(item.get("submitted_at"))
            ),
        )
        for page, index, item in explode_page_items(pages)
        if item.get("response_id") is not None
    ]
    return sorted(
        response_copies,
        key=lambda copy: (
            not copy.completed,
            copy.fetched_at,
            copy.page_id,
            copy.index,
        ),
    )


def newest_landed(rows):
    return max((row["landed"] for row in rows if row["landed"]), default=None)


def cursors(stored):
    return newest_landed(stored) or EPOCH, max(
        (row["submitted"] for row in stored if row["submitted"]), default=EPOCH
    )


def since(response_copies, landed, submitted):
    def is_before_cursor(copy):
        timestamp, cursor = (
            (copy.stated, submitted) if copy.completed else (copy.landed, landed)
        )
        return timestamp is not None and timestamp < cursor

    return [copy for copy in response_copies if not is_before_cursor(copy)]


def responses(response_copies):
    return deduplicate_by_id(
        {
            "id": copy.id,
            "form": copy.form,
            "ip_address": get_nested(copy.item, "metadata", "network_id"),
            "landed": copy.landed,
            "submitted": copy.submitted,
            "agent": get_nested(copy.item, "metadata", "user_agent"),
            "referer": get_nested(copy.item, "metadata", "referer"),
        }
        for copy in response_copies
    )


def choice_texts(answer):
    """Return a choice answer both as JSON and as pipe-delimited labels."""
    value = answer.get(answer["type"]) or {}
    is_single_choice = answer["type"] == "choice"
    ids = [value.get("id")] if is_single_choice else value.get("ids") or []
    labels = [value.get("label")] if is_single_choice else value.get("labels") or []
    pairs = [*zip(ids, labels), ("other", value.get("other"))]
    return {
        "encoded": compact(dict(pair for pair in pairs if None not in pair)),
        "flat": "|".join(
            text for text in [*labels, value.get("other")] if text is not None
        ),
    }


def answer_text(answer, encoding):
    if answer["type"] in ("choice", "choices"):
        return choice_texts(answer)[encoding]
    value = answer.get(answer["type"])
    return (
        compact(value) if isinstance(value, (dict, list, RawJsonNumber)) else str(value)
    )


def build_answer_rows(copy, hash_fn=key, encoding="encoded"):
    entries = [
        (name, hash_fn(f"{copy.form}hidden{name}"), "hidden", value)
        for name, value in (copy.item.get("hidden") or {}).items()
    ]
    for answer in copy.item.get("answers") or []:
        field = get_nested(answer, "field", "id")
        data_type = get_nested(answer, "type")
        entries.append(
            None
            if None in (field, data_type)
            else (field, field, data_type, answer_text(answer, encoding))
        )
    return [
        {
            "id": hash_fn(copy.form + copy.id + entry[0]),
            "form": copy.form,
            "response": copy.id,
            "sequence": sequence,
            **dict(zip(("field", "data_type_hint", "answer"), entry[1:])),
        }
        for sequence, entry in enumerate(entries)
        if entry
    ]


def answers(response_copies, **options):
    return deduplicate_by_id(
        answer
        for copy in response_copies
        for answer in build_answer_rows(copy, **options)
    )


def extract(list_pages, definitions, response_copies):
    return {
        "forms": forms(list_pages, definitions),
        "form_items": form_items(definitions),
        "responses": responses(response_copies),
        "answers": answers(response_copies),
    }


def broken(row, ids):
    """Return the foreign key columns of ``row`` whose values are missing from the parent table's ``ids``."""
    foreign_keys = {"form": "forms", "response": "responses", "field": "form_items"}
    return [
        column
        for column, parent in foreign_keys.items()
        if column in row and row[column] not in ids[parent]
    ]


def filter_valid_references(stored, batch):
    """Return the rows of ``batch`` whose foreign keys reference stored rows or other valid rows in the batch."""
    ids, valid_rows = {}, {}
    for table, rows in batch.items():
        valid_rows[table] = [row for row in rows if not broken(row, ids)]
        ids[table] = {row["id"] for row in stored.get(table, []) + valid_rows[table]}
    return valid_rows


def load(stored, batch):
    """Split the new rows of ``batch`` into those to insert into ``stored`` and those to quarantine, by table."""
    inserted, quarantined = {}, {}
    for table, valid_rows in filter_valid_references(stored, batch).items():
        existing_ids, valid_ids = {row["id"] for row in stored.get(table, [])}, {
            row["id"] for row in valid_rows
        }
        new_rows = [row for row in batch[table] if row["id"] not in existing_ids]
        inserted[table] = [row for row in new_rows if row["id"] in valid_ids]
        quarantined[table] = [row for row in new_rows if row["id"] not in valid_ids]
    return inserted, quarantined
