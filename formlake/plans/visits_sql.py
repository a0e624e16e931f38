"""What the reports on visits return, stated in plain DuckDB SQL. The tests compare the jobs with it."""


def seconds_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def week_ending_monday_sql(day: str) -> str:
    return f"({day} + ((8 - isodow({day})) % 7)::INTEGER)"


def _lower_ascii_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _duration_label_sql(seconds: str) -> str:
    whole = f"floor(round({seconds}, 6))::BIGINT"
    return f"CASE WHEN {whole} >= 0 THEN printf('%02dm%02ds', {whole} // 60, {whole} % 60) END"


_COMPLETION_SECONDS = seconds_between_sql("landed", "submitted")

_EXACT_DAILY_STATS = f"""
    SELECT form, landed::DATE AS date, avg({_COMPLETION_SECONDS}) AS avg_time, count(*) AS landings,
           count(submitted) AS submissions, submissions / landings AS rate,
           landings - submissions AS abandoned
    FROM responses WHERE landed IS NOT NULL GROUP BY 1, 2
"""

REPORTED_DAILY_STATS = f"""
    SELECT * REPLACE (coalesce(avg_time, 0) AS avg_time, if(submissions = 0, 0, abandoned) AS abandoned)
    FROM ({_EXACT_DAILY_STATS})
"""

_TRACKED_DAILY_STATS = f"SELECT * FROM ({REPORTED_DAILY_STATS}) WHERE form IN (SELECT form_id FROM tracked_fields)"


def _weekly_rollup_sql(days: str) -> str:
    return f"""
        WITH days AS (SELECT * REPLACE ({week_ending_monday_sql("date")} AS date) FROM ({days})),
        weeks AS (
            SELECT form, unnest(generate_series(min(date), max(date), INTERVAL 7 DAY))::DATE AS date
            FROM days GROUP BY form
        )
        SELECT form, date, coalesce(sum(abandoned), 0)::BIGINT AS abandoned,
               coalesce(sum(submissions), 0)::BIGINT AS submissions, avg(avg_time) AS avg_time
        FROM weeks LEFT JOIN days USING (form, date) GROUP BY form, date
    """


DAILY_CONVERSION = f"""
    SELECT d.form, f.title, d.* EXCLUDE (form) FROM ({REPORTED_DAILY_STATS}) d LEFT JOIN forms f ON f.id = d.form
"""

WEEKLY_CONVERSION = _weekly_rollup_sql(_TRACKED_DAILY_STATS)

WEEKLY_TRUE_CONVERSION = _weekly_rollup_sql(_EXACT_DAILY_STATS)

FORM_CONVERSION_SUMMARY = f"""
    WITH totals AS (
        SELECT form, sum(landings)::BIGINT AS landings, sum(submissions)::BIGINT AS submissions,
               avg(avg_time) AS avg_time
        FROM ({_TRACKED_DAILY_STATS}) GROUP BY form
    )
    SELECT form, landings, submissions, 100 * submissions / landings AS percent, avg_time,
           printf('%.2f%%', round_even(10000 * submissions / landings, 0) / 100) AS percent_label,
           {_duration_label_sql("avg_time")} AS time_label,
           concat('«', form, '» ', title) AS caption
    FROM totals LEFT JOIN forms ON forms.id = form
"""

COMPLETION_TIME_STATS = f"""
    SELECT form, count(*) AS days, avg(avg_time) AS mean_time, median(avg_time) AS median_time,
           stddev_samp(avg_time) AS std_time
    FROM ({REPORTED_DAILY_STATS}) GROUP BY form
"""

COMPLETION_TIME_LABELS = f"""
    SELECT form, {_duration_label_sql("mean_time")} AS mean_label, {_duration_label_sql("median_time")} AS median_label,
           {_duration_label_sql("std_time")} AS std_label
    FROM ({COMPLETION_TIME_STATS}) WHERE form IN (SELECT form_id FROM tracked_fields)
"""

CONVERSION_BY_REFERER = f"""
    SELECT form, {_lower_ascii_sql("regexp_extract(coalesce(referer, ''), '://([^/?#:]*)', 1)")} AS host,
           count(*) AS landings, count(submitted) AS submissions, submissions / landings AS rate,
           median({_COMPLETION_SECONDS}) AS median_seconds
    FROM responses GROUP BY 1, 2
"""

VISIT_SESSIONS = """
    WITH marked AS (
        SELECT *, ip_address IS NULL OR coalesce(
            landed > INTERVAL 1800 SECOND + lag(landed) OVER (PARTITION BY form, ip_address ORDER BY landed, id),
            true) AS opens
        FROM responses WHERE landed IS NOT NULL
    ),
    numbered AS (
        SELECT *, count_if(opens) OVER (PARTITION BY form, ip_address ORDER BY landed, id) AS session
        FROM marked
    )
    SELECT any_value(id) FILTER (opens) AS session_id, form, ip_address, min(landed) AS first_landed,
           max(landed) AS last_landed, count(*) AS landings, count(submitted) AS submissions
    FROM numbered GROUP BY form, ip_address, session
"""

RESPONSES_IN_TIME_ORDER = """
    SELECT id, form, landed, submitted,
           row_number() OVER (ORDER BY landed NULLS LAST, id) AS landed_place,
           row_number() OVER (ORDER BY submitted NULLS LAST, id) AS submitted_place
    FROM responses
"""

REPEATED_SUBMISSIONS = f"""
    WITH contents AS (
        SELECT response AS id, list_sort(list(DISTINCT {{'field': field, 'answer': answer}})) AS content
        FROM answers WHERE data_type_hint IS DISTINCT FROM 'hidden' GROUP BY response
    )
    SELECT id, form, first_value(id) OVER alike AS original_id,
           {seconds_between_sql("first_value(submitted) OVER alike", "submitted")} AS seconds_after
    FROM responses JOIN contents USING (id)
    WHERE submitted IS NOT NULL AND ip_address IS NOT NULL
    WINDOW alike AS (PARTITION BY form, ip_address, content ORDER BY submitted, id)
    QUALIFY id <> original_id
"""

RESPONDENT_GROUPS = f"""
    WITH RECURSIVE carried AS (
        SELECT DISTINCT a.response AS id, a.data_type_hint AS kind,
               if(kind = 'email', {_lower_ascii_sql("trim(a.answer, ' ')")}, a.answer) AS value
        FROM answers a JOIN responses r ON r.id = a.response LEFT JOIN form_items i ON i.id = a.field
        WHERE (kind = 'email' OR kind = 'hidden' AND i.name = 'uid') AND value <> ''
    ),
    reached(kind, value, origin) AS (
        SELECT kind, value, min(id) FROM carried GROUP BY kind, value
        UNION
        SELECT other.kind, other.value, origin
        FROM reached JOIN carried one USING (kind, value) JOIN carried other ON other.id = one.id
    )
    SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM carried JOIN reached USING (kind, value) GROUP BY id
"""
