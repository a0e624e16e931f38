"""DuckDB reference queries for the extraction jobs. Tests compare job output against them.

DuckDB does not support SHAKE-256, so jobs that return hashed keys have no reference query.
"""


def _parse_documents_sql(table: str) -> str:
    return f"""
        SELECT DISTINCT * EXCLUDE (payload),
               CASE WHEN json_valid(payload) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS document
        FROM {table}
    """


def _parse_pages_sql(table: str) -> str:
    return f"""
        SELECT *, CASE WHEN json_type(document, '$.items') = 'ARRAY'
                       THEN json_extract(document, '$.items[*]') END AS items
        FROM ({_parse_documents_sql(table)})
    """


def _unnest_items_sql(table: str) -> str:
    return f"""
        SELECT * EXCLUDE (document, items), unnest(items) AS item,
               (generate_subscripts(items, 1) - 1)::INTEGER AS item_index
        FROM ({_parse_pages_sql(table)})
    """


def _parse_timestamp_sql(key: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$"
    return f"TRY_CAST(regexp_extract(item ->> '{key}', '{pattern}', 1) AS TIMESTAMP)"


PARSED_RESPONSE_COPIES = f"""
    SELECT *, item ->> 'response_id' AS response_id, {_parse_timestamp_sql("landed_at")} AS landed,
           {_parse_timestamp_sql("submitted_at")} AS stated_submitted,
           CASE WHEN json_type(item, '$.answers') IS DISTINCT FROM 'NULL'
                THEN stated_submitted END AS submitted
    FROM ({_unnest_items_sql("response_pages")}) WHERE response_id IS NOT NULL
"""

EXTRACT_FORMS = f"""
    WITH listed AS (
        SELECT item ->> 'id' AS id, item FROM ({_unnest_items_sql("form_list_pages")}) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, item_index) = 1
    ),
    defined AS (
        SELECT form AS id, document ->> '$.workspace.href' AS href
        FROM ({_parse_documents_sql("form_definitions")}) WHERE href IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY form ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
    SELECT id, right(href, 6) AS workspace, {_parse_timestamp_sql("last_updated_at")} AS updated,
           item ->> '$._links.display' AS url, item ->> 'title' AS title, NULL::VARCHAR AS description
    FROM listed LEFT JOIN defined USING (id)
"""

RESPONSE_COPIES = f"""
    SELECT page_id, item_index, fetched_at, completed, form, response_id, landed, submitted FROM ({PARSED_RESPONSE_COPIES})
"""

EXTRACT_RESPONSES = f"""
    SELECT response_id AS id, form, item ->> '$.metadata.network_id' AS ip_address, landed, submitted,
           item ->> '$.metadata.user_agent' AS agent, item ->> '$.metadata.referer' AS referer
    FROM ({PARSED_RESPONSE_COPIES})
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY completed DESC, fetched_at, page_id, item_index) = 1
"""

FOLLOW_PAGE_CHAINS = f"""
    WITH RECURSIVE readable AS (
        SELECT request_id, page_id, before_token, len(items) AS item_count, items[-1] ->> 'token' AS token
        FROM ({_parse_pages_sql("response_pages")}) WHERE items IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id, before_token ORDER BY page_id) = 1
    ),
    walk AS (
        SELECT request_id, page_id, item_count, item_count AS items_so_far, token, [page_id] AS seen
        FROM readable WHERE before_token IS NULL
        UNION ALL
        SELECT p.request_id, p.page_id, p.item_count, w.items_so_far + p.item_count, p.token,
               list_append(w.seen, p.page_id)
        FROM walk w JOIN readable p ON p.request_id = w.request_id AND p.before_token = w.token
        WHERE NOT list_contains(w.seen, p.page_id)
    )
    SELECT request_id, len(seen)::INTEGER AS step, page_id, item_count, items_so_far FROM walk
"""

PAGE_COMPLETENESS = f"""
    SELECT request_id, form, completed, count(items) AS good_pages, count(*) - good_pages AS failed_pages,
           max((document ->> 'total_items')::BIGINT) FILTER (items IS NOT NULL) AS announced,
           coalesce(sum(len(items)), 0)::BIGINT AS delivered,
           list_unique(flatten(list(document ->> '$.items[*].response_id')))::BIGINT AS distinct_responses,
           coalesce(distinct_responses >= announced, false) AS complete
    FROM ({_parse_pages_sql("response_pages")}) GROUP BY 1, 2, 3
"""

PAYLOAD_KEY_DRIFT = f"""
    WITH objects AS (
        SELECT fetched_at::DATE AS fetch_date, completed, item
        FROM ({_unnest_items_sql("response_pages")}) WHERE json_type(item) = 'OBJECT'
    ),
    members AS (
        SELECT fetch_date, completed, key_name, json_type(item, '/' || key_name) AS kind
        FROM objects, (SELECT DISTINCT unnest(json_keys(item)) AS key_name FROM objects)
    )
    SELECT fetch_date, completed, key_name, count(*) FILTER (kind <> 'NULL') AS with_value,
           count(*) FILTER (kind = 'NULL') AS with_null, count(*) FILTER (kind IS NULL) AS absent
    FROM members GROUP BY ALL
"""

QUARANTINE_PAYLOADS = f"""
    WITH replies AS (
        SELECT 'form_list_pages' AS source, page_id AS source_id, document, items IS NULL AS unusable
        FROM ({_parse_pages_sql("form_list_pages")})
        UNION ALL
        SELECT 'response_pages', page_id, document, items IS NULL FROM ({_parse_pages_sql("response_pages")})
        UNION ALL
        SELECT 'form_definitions', fetch_id, document, (document ->> '$.workspace.href') IS NULL
        FROM ({_parse_documents_sql("form_definitions")})
    ),
    flaws AS (
        SELECT page_id, item_index, unnest([
            CASE WHEN (item ->> 'response_id') IS NULL THEN 'no_id' END,
            CASE WHEN {_parse_timestamp_sql("landed_at")} IS NULL THEN 'bad_landed' END,
            CASE WHEN (item ->> 'submitted_at') IS NOT NULL AND {_parse_timestamp_sql("submitted_at")} IS NULL
                 THEN 'bad_submitted' END,
            CASE WHEN (item ->> 'metadata') IS NULL THEN 'no_metadata' END,
            CASE WHEN len(list_filter(json_extract(item, '$.answers[*]'),
                          lambda a: (a ->> 'type') IS NULL OR (a ->> '$.field.id') IS NULL)) > 0
                 THEN 'bad_answer' END
        ]) AS reason
        FROM ({_unnest_items_sql("response_pages")})
    )
    SELECT source, source_id, -1 AS item_index, if(document IS NULL, 'not_json', 'error_reply') AS reason
    FROM replies WHERE unusable
    UNION ALL
    SELECT 'form_list_pages', page_id, item_index, 'no_id'
    FROM ({_unnest_items_sql("form_list_pages")}) WHERE (item ->> 'id') IS NULL
    UNION ALL
    SELECT 'response_pages', * FROM flaws WHERE reason IS NOT NULL
"""
