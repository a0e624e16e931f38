"""DuckDB reference queries for the answer jobs. Tests compare job output against them."""

from formlake.plans.scores_sql import parse_number_sql
from formlake.plans.visits_sql import week_ending_monday_sql

_ITEM_LABELS = """
    i.id AS field_id, i.name AS field_name, i.parent_id AS field_parent_id,
    i.parent_name AS field_parent_name, i.position, i.type, i.title AS field_title,
    i.description AS field_description
"""

SUPER_ANSWERS = f"""
    SELECT a.id, r.id AS response_id, r.ip_address, r.landed, r.submitted, f.id AS form_id,
           f.title AS form_title, a.sequence, {_ITEM_LABELS}, a.data_type_hint, a.answer
    FROM responses r JOIN forms f ON f.id = r.form
    LEFT JOIN (answers a JOIN form_items i ON i.id = a.field) ON a.response = r.id
"""

ITEMS_WITH_ANSWERS = f"""
    SELECT {_ITEM_LABELS}, a.id, a.response AS response_id, a.sequence, a.data_type_hint, a.answer
    FROM form_items i LEFT JOIN answers a ON a.field = i.id
"""

_TRACKED_ANSWERS = f"""
    SELECT id AS answer_id, response_id, form_id, field_name, submitted, {parse_number_sql("answer")} AS answer
    FROM ({SUPER_ANSWERS}) SEMI JOIN tracked_fields USING (form_id, field_name)
"""

TRACKED_ANSWER_SERIES = f"SELECT * EXCLUDE (response_id) FROM ({_TRACKED_ANSWERS})"

WEEKLY_ANSWER_COUNTS = f"""
    WITH dated AS (
        SELECT *, {week_ending_monday_sql("submitted::DATE")} AS week_end
        FROM ({_TRACKED_ANSWERS}) WHERE submitted IS NOT NULL
    ),
    weeks AS (
        SELECT form_id, field_name,
               unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
        FROM dated GROUP BY form_id, field_name
    )
    SELECT form_id, field_name, week_end, count(answer_id) AS answer_count,
           count(DISTINCT response_id) AS response_count, avg(answer) AS average
    FROM weeks LEFT JOIN dated USING (form_id, field_name, week_end) GROUP BY ALL
"""

ITEM_ANSWER_RATES = """
    SELECT *, answered / nullif(submissions, 0) AS rate FROM (
        SELECT i.id, i.form, i.position, i.name,
               (SELECT count(*) FROM answers a WHERE a.field = i.id) AS answer_count,
               (SELECT count(submitted) FROM responses r WHERE r.form = i.form) AS submissions,
               (SELECT count(DISTINCT r.id) FROM answers a JOIN responses r ON r.id = a.response
                WHERE a.field = i.id AND a.answer IS NOT NULL
                  AND r.form = i.form AND r.submitted IS NOT NULL) AS answered
        FROM form_items i
    )
"""

CHOICE_DISTRIBUTION = """
    WITH parsed AS (
        SELECT form, field, response, CASE WHEN json_valid(answer) THEN answer::JSON END AS document
        FROM answers WHERE data_type_hint IN ('choice', 'choices')
    ),
    choices AS (
        SELECT *, count(DISTINCT response) OVER (PARTITION BY form, field) AS asked
        FROM parsed WHERE json_type(document) = 'OBJECT'
    ),
    picked AS (
        SELECT *, unnest(json_keys(document)) AS option_id, unnest(document ->> '$.*') AS text,
               unnest(json_type(document, '$.*')) AS kind
        FROM choices
    )
    SELECT form, field, option_id, min(text) FILTER (option_id <> 'other' AND kind = 'VARCHAR') AS label,
           count(DISTINCT response) AS picks, picks / asked AS share
    FROM picked GROUP BY form, field, option_id, asked
"""

TYPED_ANSWERS = f"""
    SELECT id, data_type_hint,
           CASE WHEN data_type_hint = 'number' THEN {parse_number_sql("answer")} END AS number_value,
           CASE WHEN data_type_hint = 'boolean' AND answer IN ('True', 'False')
                THEN answer = 'True' END AS boolean_value,
           CASE WHEN data_type_hint = 'date' AND answer NOT LIKE '0000%'
                     AND regexp_matches(answer, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(answer[:10] AS DATE) END AS date_value,
           coalesce(data_type_hint IN ('number', 'boolean', 'date'), false) AND answer IS NOT NULL
               AND number_value IS NULL AND boolean_value IS NULL AND date_value IS NULL AS misfit
    FROM answers
"""

RESPONSE_RECORDS = """
    WITH sheets AS (
        SELECT a.response AS id,
               list(coalesce(i.name, a.field) ORDER BY a.sequence, a.id) AS names,
               list(a.answer ORDER BY a.sequence, a.id) AS texts
        FROM answers a LEFT JOIN form_items i ON i.id = a.field GROUP BY a.response
    )
    SELECT id, form, landed, submitted, coalesce(names, []) AS field_names, coalesce(texts, []) AS answer_texts
    FROM responses LEFT JOIN sheets USING (id)
"""

ANSWERS_BY_LANDING = """
    SELECT a.id, a.response, a.sequence, r.landed,
           row_number() OVER (ORDER BY r.landed NULLS LAST, a.response, a.sequence, a.id) AS place
    FROM answers a LEFT JOIN responses r ON r.id = a.response
"""

BROWSE_ANSWERS = """
    SELECT row_number() OVER (ORDER BY id) - 1 AS row_index, * FROM answers
    QUALIFY row_index < 50 OR row_index BETWEEN 26185 AND 26188
"""

CLEAN_ANSWER_TEXT = """
    SELECT id, replace(a.answer, chr(8203), '') AS answer,
           coalesce(len(string_split(a.answer, chr(8203))) - 1, 0)::INTEGER AS removed
    FROM answers a
"""

CODEPOINT_AUDIT = """
    SELECT printf('%04x', point) AS codepoint, point > 65535 AS four_bytes, count(*) AS occurrences,
           count(DISTINCT id) AS answer_count, min(id) AS first_id
    FROM (SELECT id, unicode(unnest(string_split(answer, ''))) AS point FROM answers WHERE answer <> '')
    GROUP BY point
"""
