"""DuckDB reference queries that tests use to verify the output of the NPS reports."""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a decimal number, yielding NULL for invalid input."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


_SCORED_ANSWERS_BASE = f"""
    SELECT a.id AS answer_id, a.response, a.sequence, a.form AS form_id, a.field AS field_id,
           i.name AS field_name, i.type, i.title AS field_title, f.title AS form_title, f.workspace,
           r.submitted, a.answer, {parse_number_sql("a.answer")} AS score,
           CASE WHEN score < 7 THEN 'detractor'
                WHEN score BETWEEN 7 AND 8 THEN 'passive'
                WHEN score >= 9 THEN 'promoter' END AS bucket
    FROM answers a
    JOIN responses r ON r.id = a.response AND r.submitted IS NOT NULL
    JOIN form_items i ON i.id = a.field AND i.form = a.form
    JOIN forms f ON f.id = a.form
    WHERE a.data_type_hint = 'number'
"""

_BUCKET_COUNTS = """
    count(*) FILTER (bucket = 'detractor') AS detractors,
    count(*) FILTER (bucket = 'passive') AS passives,
    count(*) FILTER (bucket = 'promoter') AS promoters,
    count(answer) AS total
"""

# NPS is the mean of these per-answer contributions.
_NPS_CONTRIBUTION = """CASE WHEN bucket = 'promoter' THEN 1 WHEN bucket = 'detractor' THEN -1
                WHEN answer IS NOT NULL THEN 0 END"""

SCORED_ANSWERS = f"""
    SELECT answer_id, response, form_id, field_id, field_name, submitted, score, bucket FROM ({_SCORED_ANSWERS_BASE})
"""

NPS_SUMMARY = f"""
    SELECT form_id, field_name, min(submitted) AS first, max(submitted) AS last,
           first(type ORDER BY field_id) AS type, any_value(form_title) AS form_title,
           first(field_title ORDER BY field_id) AS field_title,
           avg({_NPS_CONTRIBUTION}) AS nps, {_BUCKET_COUNTS}, avg(score) AS average, stddev_pop(score) AS std_deviation
    FROM ({_SCORED_ANSWERS_BASE}) GROUP BY form_id, field_name
"""

NPS_DAILY = f"""
    SELECT answer_id, form_id, field_name, submitted AS date, type, form_title, field_title,
           avg({_NPS_CONTRIBUTION}) OVER same_day AS nps_ofdate,
           count(*) FILTER (bucket = 'detractor') OVER same_day AS detractors,
           count(*) FILTER (bucket = 'passive') OVER same_day AS passives,
           count(*) FILTER (bucket = 'promoter') OVER same_day AS promoters,
           count(answer) OVER same_day AS total,
           avg({_NPS_CONTRIBUTION}) OVER so_far AS nps_cumulative,
           count(*) FILTER (bucket = 'detractor') OVER so_far AS detr_cumulative,
           count(*) FILTER (bucket = 'passive') OVER so_far AS pass_cumulative,
           count(*) FILTER (bucket = 'promoter') OVER so_far AS prom_cumulative,
           count(answer) OVER so_far AS totl_cumulative
    FROM ({_SCORED_ANSWERS_BASE})
    WINDOW same_day AS (PARTITION BY field_id, submitted::DATE),
           so_far AS (PARTITION BY field_id ORDER BY submitted, response, answer_id)
"""

TRACKED_NPS_SUMMARY = f"""
    SELECT * FROM ({NPS_SUMMARY}) SEMI JOIN tracked_fields USING (form_id, field_name)
"""

TRACKED_NPS_EVOLUTION = f"""
    SELECT answer_id, form_id, field_name, date, totl_cumulative,
           100 * nps_cumulative AS nps_cumulative_percent,
           concat('«', form_id, '» ', form_title) AS caption
    FROM ({NPS_DAILY}) SEMI JOIN tracked_fields USING (form_id, field_name)
"""

NPS_CALENDAR = f"""
    WITH votes AS (SELECT form_id, field_id, submitted::DATE AS day, {_NPS_CONTRIBUTION} AS vote FROM ({_SCORED_ANSWERS_BASE})),
    days AS (
        SELECT field_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
        FROM votes GROUP BY field_id
    )
    SELECT form_id, field_id, date,
           count(vote) FILTER (day = date) AS total, avg(vote) FILTER (day = date) AS nps,
           count(vote) FILTER (date - day < 28) AS total_28d, avg(vote) FILTER (date - day < 28) AS nps_28d,
           count(vote) AS total_cumulative, avg(vote) AS nps_cumulative
    FROM days JOIN votes USING (field_id) WHERE day <= date GROUP BY ALL
"""

NPS_WORKSPACE_ROLLUP = f"""
    WITH asked AS (SELECT * FROM ({_SCORED_ANSWERS_BASE}) WHERE type IN ('nps', 'opinion_scale')),
    scoped AS (
        SELECT 'form' AS scope, form_id AS scope_id, * FROM asked
        UNION ALL SELECT 'workspace', coalesce(workspace, ''), * FROM asked
        UNION ALL SELECT 'all', '', * FROM asked
    )
    SELECT scope, scope_id, date_trunc('month', submitted)::DATE AS month, {_BUCKET_COUNTS}, avg({_NPS_CONTRIBUTION}) AS nps
    FROM scoped GROUP BY ALL
"""

NPS_BY_HIDDEN_VALUE = f"""
    WITH segments AS (
        SELECT DISTINCT a.response, i.name AS hidden_name, a.answer AS hidden_value
        FROM answers a JOIN form_items i ON i.id = a.field
        WHERE a.data_type_hint = 'hidden' AND i.name IS NOT NULL AND a.answer IS NOT NULL
    )
    SELECT form_id, field_id, hidden_name, hidden_value, {_BUCKET_COUNTS}, avg({_NPS_CONTRIBUTION}) AS nps
    FROM ({_SCORED_ANSWERS_BASE}) JOIN segments USING (response) GROUP BY ALL
"""

NPS_BY_CHOICE = f"""
    WITH picks AS (
        SELECT DISTINCT response, field AS choice_field,
               unnest(json_keys(CASE WHEN json_valid(answer) THEN answer END)) AS option_id
        FROM answers WHERE data_type_hint IN ('choice', 'choices')
    )
    SELECT form_id, field_id, choice_field, option_id, {_BUCKET_COUNTS}, avg({_NPS_CONTRIBUTION}) AS nps
    FROM ({_SCORED_ANSWERS_BASE}) JOIN picks USING (response) GROUP BY ALL
"""

NPS_BUCKET_MOVES = f"""
    WITH people AS (
        SELECT a.response, min(a.answer) AS respondent
        FROM answers a JOIN form_items i ON i.id = a.field
        WHERE a.data_type_hint = 'hidden' AND i.name = 'uid' AND a.answer <> '' GROUP BY ALL
    ),
    counted AS (
        SELECT * FROM ({_SCORED_ANSWERS_BASE}) WHERE bucket IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY response, field_id ORDER BY sequence, answer_id) = 1
    ),
    neighbours AS (
        SELECT form_id, field_id, respondent, bucket AS to_bucket,
               lag(bucket) OVER (PARTITION BY field_id, respondent ORDER BY submitted, response) AS from_bucket
        FROM counted JOIN people USING (response)
    )
    SELECT form_id, field_id, from_bucket, to_bucket,
           count(*) AS moves, count(DISTINCT respondent) AS respondents
    FROM neighbours WHERE from_bucket IS NOT NULL GROUP BY ALL
"""

SCORE_CORRELATIONS = f"""
    WITH counted AS (
        SELECT * FROM ({_SCORED_ANSWERS_BASE}) WHERE score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY response, field_id ORDER BY sequence, answer_id) = 1
    )
    SELECT a.form_id, a.field_id AS field_a, b.field_id AS field_b, count(*) AS pairs,
           CASE WHEN count(DISTINCT a.score) = 1 OR count(DISTINCT b.score) = 1 THEN NULL
                WHEN abs(corr(a.score, b.score)) <= 1e-9 THEN 0
                ELSE corr(a.score, b.score) END AS correlation
    FROM counted a JOIN counted b USING (response, form_id)
    WHERE a.field_id < b.field_id GROUP BY 1, 2, 3
"""
