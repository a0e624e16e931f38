"""DuckDB reference queries for the audit jobs. Tests compare job output against them."""

from formlake.plans.extraction_sql import PARSED_RESPONSE_COPIES, EXTRACT_RESPONSES
from formlake.plans.visits_sql import seconds_between_sql
from formlake.schemas import DATA_TABLES

_EPOCH = "TIMESTAMP '1970-01-01'"

SYNC_CURSORS = f"""
    SELECT *, {seconds_between_sql("landed_cursor", "global_landed")} AS landed_lag,
           {seconds_between_sql("submitted_cursor", "global_submitted")} AS submitted_lag
    FROM (
        SELECT form, coalesce(max(landed), {_EPOCH}) AS landed_cursor,
               coalesce(max(submitted), {_EPOCH}) AS submitted_cursor,
               coalesce(max(max(landed)) OVER (), {_EPOCH}) AS global_landed,
               coalesce(max(max(submitted)) OVER (), {_EPOCH}) AS global_submitted
        FROM responses FULL JOIN (SELECT id AS form FROM forms) USING (form) GROUP BY form
    )
"""


def _behind_cursor_sql(from_clause: str) -> str:
    return f"""coalesce(if(c.completed,
        c.stated_submitted < (SELECT coalesce(max(r.submitted), {_EPOCH}) FROM {from_clause}),
        c.landed < (SELECT coalesce(max(r.landed), {_EPOCH}) FROM {from_clause})), false)"""


LATE_RESPONSES = f"""
    WITH judged AS (
        SELECT response_id AS id, fetched_at, {_behind_cursor_sql("responses r")} AS behind,
               {_behind_cursor_sql("responses r WHERE r.form = c.form")} AS behind_form
        FROM ({PARSED_RESPONSE_COPIES}) c
    )
    SELECT id, form, landed, submitted, min(fetched_at) AS first_fetched,
           bool_or(NOT behind_form) AS caught_per_form
    FROM ({EXTRACT_RESPONSES}) JOIN judged USING (id) ANTI JOIN responses USING (id)
    GROUP BY ALL HAVING bool_and(behind)
"""

SYNC_DELAY = f"""
    WITH runs AS (
        SELECT min(id) AS run_id, timestamp AS run_time,
               {seconds_between_sql("lag(timestamp) OVER (ORDER BY timestamp)", "timestamp")} AS gap_seconds
        FROM sync_log WHERE timestamp IS NOT NULL GROUP BY timestamp
    ),
    waits AS (
        SELECT run_id, {seconds_between_sql("submitted", "run_time")} AS wait
        FROM (SELECT submitted FROM responses WHERE submitted IS NOT NULL) ASOF JOIN runs ON submitted <= run_time
    )
    SELECT run_id, run_time, gap_seconds, count(wait) AS submissions, avg(wait) AS avg_wait,
           max(wait) AS max_wait
    FROM runs LEFT JOIN waits USING (run_id) GROUP BY ALL
"""

RECONCILE_ANSWERS = """
    WITH staged AS (
        SELECT struct_pack(form, response, sequence, field, data_type_hint, answer) AS content, count(*) AS n
        FROM staged_answers GROUP BY ALL
    ),
    stored AS (
        SELECT struct_pack(form, response, sequence, field, data_type_hint, answer) AS content, count(*) AS n
        FROM answers GROUP BY ALL
    )
    SELECT unnest(coalesce(l.content, r.content)),
           CASE WHEN r.n IS NULL THEN 'left_only' WHEN l.n IS NULL THEN 'right_only' ELSE 'both' END AS side,
           coalesce(l.n, 0) AS staged_rows, coalesce(r.n, 0) AS stored_rows
    FROM staged l FULL JOIN stored r ON l.content IS NOT DISTINCT FROM r.content
"""

MISSING_ANSWER_KEYS = (
    "SELECT DISTINCT * FROM staged_answers ANTI JOIN answers USING (id)"
)

ORPHAN_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, id, '{column}' AS column_name, {column} AS missing_value
    FROM {table} child
    WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} = child.{column})
    """
    for table, column, target in (
        ("form_items", "form", "forms WHERE id"),
        ("form_items", "parent_id", "form_items WHERE id"),
        ("form_items", "parent_name", "form_items WHERE form = child.form AND name"),
        ("responses", "form", "forms WHERE id"),
        ("answers", "form", "forms WHERE id"),
        ("answers", "response", "responses WHERE id"),
        ("answers", "field", "form_items WHERE id"),
    )
)

CONSTRAINT_VIOLATIONS = r"""
    WITH limits(table_name, column_name, required, longest, ascii_only) AS (VALUES
        ('staged_responses', 'id', true, 45, true),
        ('staged_responses', 'form', true, 8, true),
        ('staged_responses', 'ip_address', false, 40, true),
        ('staged_answers', 'id', true, 30, false),
        ('staged_answers', 'form', true, 8, true),
        ('staged_answers', 'response', true, 45, true),
        ('staged_answers', 'sequence', true, NULL, false),
        ('staged_answers', 'field', true, 30, true),
        ('staged_answers', 'data_type_hint', false, 20, false)
    ),
    cells AS (
        SELECT 'staged_responses' AS table_name, load_seq,
               unnest(['id', 'form', 'ip_address']) AS column_name, unnest([id, form, ip_address]) AS value
        FROM staged_responses
        UNION
        SELECT 'staged_answers', load_seq,
               unnest(['id', 'form', 'response', 'sequence', 'field', 'data_type_hint']),
               unnest([id, form, response, sequence::VARCHAR, field, data_type_hint])
        FROM staged_answers
    ),
    judged AS (
        SELECT table_name, load_seq, column_name, unnest([
            CASE WHEN required AND value IS NULL THEN 'null' END,
            CASE WHEN length(value) > longest THEN 'too_long' END,
            CASE WHEN ascii_only AND regexp_matches(value, '[^\x00-\x7f]') THEN 'not_ascii' END,
            CASE WHEN column_name = 'sequence' AND value LIKE '-%' THEN 'negative' END,
            CASE WHEN column_name = 'id' AND value IS NOT NULL
                      AND load_seq > min(load_seq) OVER (PARTITION BY table_name, column_name, value)
                 THEN 'duplicate' END
        ]) AS rule
        FROM cells JOIN limits USING (table_name, column_name)
    )
    SELECT * FROM judged WHERE rule IS NOT NULL
"""

TYPE_FREQUENCIES = """
    SELECT source, type, count(*) AS row_count,
           (row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, type))::INTEGER AS place
    FROM (SELECT 'answers' AS source, data_type_hint AS type FROM answers
          UNION ALL SELECT 'form_items', type FROM form_items)
    WHERE type IS NOT NULL GROUP BY source, type
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal,
           '{data_type}' AS data_type, count(*) AS row_count, count({column}) AS non_null
    FROM {table.name}
    """
    for table in DATA_TABLES
    for ordinal, (column, data_type) in enumerate(table.types.items())
)
