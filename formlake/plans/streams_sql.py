"""DuckDB reference queries that tests use to verify the final output of the streaming jobs."""

from formlake.plans.answers_sql import SUPER_ANSWERS
from formlake.plans.extraction_sql import PARSED_RESPONSE_COPIES
from formlake.plans.scores_sql import NPS_SUMMARY
from formlake.plans.visits_sql import REPORTED_DAILY_STATS

STREAM_RESPONSE_STATE = f"""
    SELECT form, response_id, if(count(submitted) > 0, 'submitted', 'landed') AS state,
           min(landed) AS landed, max(submitted) AS submitted, min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen, count(DISTINCT page_id) AS pages
    FROM ({PARSED_RESPONSE_COPIES}) GROUP BY form, response_id
"""

STREAM_NPS = f"""
    SELECT form_id, field_name, detractors, passives, promoters, total, nps, last FROM ({NPS_SUMMARY})
"""

STREAM_DAILY_CONVERSION = f"SELECT form, date, landings, submissions, rate, avg_time FROM ({REPORTED_DAILY_STATS})"

STREAM_SUPER_ANSWERS = f"""
    SELECT id, response_id, landed, submitted, form_id, form_title, field_id, field_name, answer
    FROM ({SUPER_ANSWERS}) WHERE id IS NOT NULL
"""
