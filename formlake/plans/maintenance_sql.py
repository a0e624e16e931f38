"""DuckDB reference queries that tests use to verify the output of the maintenance jobs."""

from formlake.plans.answers_sql import SUPER_ANSWERS
from formlake.plans.scores_sql import NPS_DAILY, NPS_SUMMARY


def _insert_result_sql(table: str, predicate: str) -> str:
    return f"""
        SELECT *, false AS added FROM main.{table}
        UNION ALL
        SELECT DISTINCT * EXCLUDE (load_seq), true FROM staged_{table} ANTI JOIN main.{table} USING (id)
        WHERE {predicate} QUALIFY load_seq = min(load_seq) OVER (PARTITION BY id)
    """


_RESPONSE_NOT_NULL_CHECK = "id IS NOT NULL AND form IS NOT NULL"
_ANSWER_NOT_NULL_CHECK = f"{_RESPONSE_NOT_NULL_CHECK} AND response IS NOT NULL AND sequence IS NOT NULL AND field IS NOT NULL"
_RESPONSE_CONSTRAINT_CHECK = r"""
    regexp_full_match(id, '[\x00-\x7f]{0,45}') AND regexp_full_match(form, '[\x00-\x7f]{0,8}')
    AND regexp_full_match(coalesce(ip_address, ''), '[\x00-\x7f]{0,40}')
"""

INSERT_NEW_ANSWERS = _insert_result_sql("answers", _ANSWER_NOT_NULL_CHECK)

LOAD_SQL_DATABASE = f"SELECT * EXCLUDE (added) FROM ({_insert_result_sql('responses', _RESPONSE_CONSTRAINT_CHECK)})"

_POST_INSERT_CTES = f"responses AS ({_insert_result_sql('responses', _RESPONSE_NOT_NULL_CHECK)}), answers AS ({INSERT_NEW_ANSWERS})"

MATERIALIZE_NPS_DAILY = f"WITH {_POST_INSERT_CTES} {NPS_DAILY}"

REPORT_FROM_STORED_VIEWS = f"""
    WITH {_POST_INSERT_CTES},
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY form_id, field_name) AS points FROM ({NPS_DAILY})
        QUALIFY row_number() OVER (
            PARTITION BY form_id, field_name ORDER BY date DESC, totl_cumulative DESC, answer_id DESC
        ) = 1
    )
    SELECT form_id, field_name, coalesce(wide.size, 0) AS answer_rows, coalesce(points, 0) AS series_rows,
           coalesce(summary.total, 0) AS total, nps, date AS last_date, nps_ofdate AS last_nps_ofdate,
           nps_cumulative AS last_nps_cumulative
    FROM (SELECT DISTINCT form_id, field_name FROM tracked_fields WHERE form_id || field_name IS NOT NULL)
    LEFT JOIN (SELECT form_id, field_name, count(*) AS size FROM ({SUPER_ANSWERS}) GROUP BY ALL) wide
        USING (form_id, field_name)
    LEFT JOIN ({NPS_SUMMARY}) summary USING (form_id, field_name)
    LEFT JOIN latest USING (form_id, field_name)
"""

COMPACT_WAREHOUSE = """
    SELECT 'responses' AS table_name, id, form, id AS response, agent AS content, landed, submitted FROM responses
    UNION ALL SELECT 'answers', id, form, response, answer, NULL, NULL FROM answers
"""

MIGRATE_CHOICE_ANSWERS = """
    WITH RECURSIVE given AS (
        SELECT *, CASE WHEN json_valid(answer) THEN json_type(answer) = 'OBJECT' ELSE false END AS is_new
        FROM answers WHERE data_type_hint IN ('choice', 'choices') AND answer IS NOT NULL
    ),
    labels AS (
        SELECT field, member.value ->> '$' AS label, min(member.key) AS option_id
        FROM given, json_each(if(is_new, answer, '{}')) member
        WHERE member.type = 'VARCHAR' AND member.key != 'other'
        GROUP BY ALL HAVING count(DISTINCT member.key) = 1
    ),
    readings AS (
        SELECT id, field, data_type_hint, answer || '|' AS rest, []::VARCHAR[] AS ids, []::VARCHAR[] AS members
        FROM given WHERE NOT is_new
        UNION ALL
        SELECT id, field, data_type_hint, rest[length(label) + 2:], ids || [option_id],
               members || [concat(to_json(option_id), ':', to_json(label))]
        FROM readings JOIN labels USING (field)
        WHERE starts_with(rest, label || '|') AND (data_type_hint = 'choices' OR ids = [])
    ),
    resolved AS (
        SELECT id, '{' || array_to_string(any_value(members), ',') || '}' AS encoded FROM readings WHERE rest = ''
        GROUP BY id HAVING count(*) = 1 AND bool_and(list_unique(ids) = len(ids))
    )
    SELECT id, field, given.answer AS old_answer, coalesce(encoded, given.answer) AS answer,
           encoded IS NOT NULL AS converted
    FROM given LEFT JOIN resolved USING (id) WHERE NOT is_new
"""

UPSERT_RESPONSES = f"""
    WITH winners AS (
        SELECT * EXCLUDE (load_seq) FROM staged_responses WHERE {_RESPONSE_NOT_NULL_CHECK}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted IS NULL, load_seq DESC) = 1
    ),
    written AS (
        SELECT w.*, if(r.id IS NULL, 'inserted', 'updated') AS action
        FROM (FROM winners EXCEPT FROM responses) w LEFT JOIN responses r ON r.id = w.id
        WHERE w.submitted IS NOT NULL OR r.submitted IS NULL
    )
    SELECT * FROM written UNION ALL SELECT *, 'unchanged' FROM responses ANTI JOIN written USING (id)
"""

EXPORT_BATCH_TSV = """
    SELECT load_seq, nullif(id, '') AS id, nullif(form, '') AS form, nullif(response, '') AS response,
           sequence, nullif(field, '') AS field, nullif(data_type_hint, '') AS data_type_hint,
           nullif(answer, '') AS answer
    FROM staged_answers
"""

CASCADE_DELETE = """
    WITH RECURSIVE asked AS (SELECT DISTINCT entity, old_id AS id FROM key_changes WHERE operation = 'delete'),
    gone_forms AS (SELECT id FROM forms WHERE id IN (SELECT id FROM asked WHERE entity = 'form')),
    gone_items AS (
        SELECT id, form, name FROM form_items
        WHERE id IN (SELECT id FROM asked WHERE entity = 'item') OR form IN (FROM gone_forms)
        UNION
        SELECT c.id, c.form, c.name FROM gone_items p
        JOIN form_items c ON c.parent_id = p.id OR c.parent_name = p.name AND c.form = p.form
    ),
    gone_responses AS (
        SELECT id FROM responses
        WHERE id IN (SELECT id FROM asked WHERE entity = 'response') OR form IN (FROM gone_forms)
    ),
    gone AS (
        SELECT 'forms' AS table_name, 'form' AS entity, id FROM gone_forms
        UNION ALL SELECT 'form_items', 'item', id FROM gone_items
        UNION ALL SELECT 'responses', 'response', id FROM gone_responses
        UNION ALL SELECT 'answers', NULL, id FROM answers
        WHERE form IN (FROM gone_forms) OR response IN (FROM gone_responses)
           OR field IN (SELECT id FROM gone_items)
    )
    SELECT table_name, gone.id, asked.id IS NOT NULL AS requested FROM gone LEFT JOIN asked USING (entity, id)
"""

_COUNT_COLUMNS = """
    detractors, passives, promoters, total, detr_cumulative, pass_cumulative, prom_cumulative, totl_cumulative
"""

# Deleting a response, item or form cascades to its answers, so only the answers need to be filtered.
REFRESH_CHANGED_NPS = f"""
    WITH earlier AS (SELECT *, [{_COUNT_COLUMNS}] AS counts FROM ({NPS_DAILY})),
    later AS (
        WITH {_POST_INSERT_CTES},
        remaining AS (FROM answers ANTI JOIN (FROM ({CASCADE_DELETE}) WHERE table_name = 'answers') USING (id))
        SELECT *, [{_COUNT_COLUMNS}] AS counts FROM (WITH answers AS (FROM remaining) {NPS_DAILY})
    )
    SELECT answer_id, form_id, coalesce(a.field_name, b.field_name) AS field_name, date,
           CASE WHEN b.counts IS NULL THEN 'inserted' WHEN a.counts IS NULL THEN 'deleted' ELSE 'updated' END AS change,
           b.nps_ofdate AS nps_ofdate_before, a.nps_ofdate AS nps_ofdate_after,
           b.totl_cumulative AS totl_cumulative_before, a.totl_cumulative AS totl_cumulative_after,
           b.nps_cumulative AS nps_cumulative_before, a.nps_cumulative AS nps_cumulative_after
    FROM earlier b FULL JOIN later a USING (answer_id, form_id, date) WHERE a.counts IS DISTINCT FROM b.counts
"""

_LATEST_REKEY_REQUESTS = """
    SELECT entity, old_id, arg_max(new_id, change_id) AS new_id
    FROM key_changes WHERE operation = 'rekey' AND new_id IS NOT NULL GROUP BY entity, old_id
"""

CASCADE_REKEY = f"""
    WITH cells(table_name, id, column_name, entity, value) AS (
        SELECT 'forms', id, 'id', 'form', id FROM forms
        UNION ALL SELECT 'form_items', id, 'id', 'item', id FROM form_items
        UNION ALL SELECT 'form_items', id, 'form', 'form', form FROM form_items
        UNION ALL SELECT 'form_items', id, 'parent_id', 'item', parent_id FROM form_items
        UNION ALL SELECT 'responses', id, 'id', 'response', id FROM responses
        UNION ALL SELECT 'responses', id, 'form', 'form', form FROM responses
        UNION ALL SELECT 'answers', id, 'form', 'form', form FROM answers
        UNION ALL SELECT 'answers', id, 'response', 'response', response FROM answers
        UNION ALL SELECT 'answers', id, 'field', 'item', field FROM answers
    ),
    stored AS (SELECT entity, id FROM cells WHERE column_name = 'id'),
    applied AS (
        SELECT m.* FROM ({_LATEST_REKEY_REQUESTS}) m
        SEMI JOIN stored a ON a.entity = m.entity AND a.id = m.old_id
        ANTI JOIN stored b ON b.entity = m.entity AND b.id = m.new_id
        QUALIFY count(*) OVER (PARTITION BY m.entity, m.new_id) = 1
    )
    SELECT table_name, id, column_name, old_id AS old_value, new_id AS new_value
    FROM cells JOIN applied ON applied.entity = cells.entity AND old_id = value
"""

RESOLVE_REKEY_CHAINS = f"""
    WITH RECURSIVE moves AS ({_LATEST_REKEY_REQUESTS}),
    walk AS (
        SELECT entity, old_id, new_id AS reached, [old_id] AS seen FROM moves
        UNION ALL
        SELECT w.entity, w.old_id, m.new_id, list_append(w.seen, m.old_id)
        FROM walk w JOIN moves m ON m.entity = w.entity AND m.old_id = w.reached
        WHERE NOT list_contains(w.seen, w.reached)
    ),
    ends AS (
        SELECT *, list_contains(seen, reached) AS circular FROM walk
        QUALIFY row_number() OVER (PARTITION BY entity, old_id ORDER BY len(seen) DESC) = 1
    )
    SELECT entity, old_id, if(circular, NULL, reached) AS final_id,
           if(circular, NULL, len(seen))::INTEGER AS hops, circular
    FROM ends
"""
