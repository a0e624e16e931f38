"""Spark SQL definitions of the three reports, stored as catalog views for any session or SQL client.

Names in braces are placeholders for warehouse tables.
"""

from __future__ import annotations

from formlake.functions.scores import (
    NPS_COUNT_COLUMNS,
    MAX_PASSIVE_SCORE,
    MIN_PASSIVE_SCORE,
    MIN_PROMOTER_SCORE,
)
from formlake.functions.values import DECIMAL
from formlake.warehouse.tables import sql_text


def _expand_for_counts(template: str) -> str:
    return ", ".join(template.replace("#", name) for name in NPS_COUNT_COLUMNS)


_SCORED_SQL = f"""
    SELECT *,
           if(score < {MIN_PASSIVE_SCORE}, 1, 0) AS detractors,
           if(score BETWEEN {MIN_PASSIVE_SCORE} AND {MAX_PASSIVE_SCORE}, 1, 0) AS passives,
           if(score >= {MIN_PROMOTER_SCORE}, 1, 0) AS promoters
    FROM (
        SELECT a.id AS answer_id, a.form AS form_id, a.field AS field_id, a.response, r.submitted,
               if(a.answer RLIKE {sql_text(DECIMAL)}, try_cast(a.answer AS double), NULL) AS score,
               if(a.answer IS NULL, 0, 1) AS total
        FROM {{answers}} a JOIN {{responses}} r ON r.id = a.response
        WHERE a.data_type_hint = 'number' AND r.submitted IS NOT NULL
    )
"""

_QUESTIONS_SQL = """
    SELECT i.form AS form_id, i.id AS field_id, i.name AS field_name, i.type,
           f.title AS form_title, i.title AS field_title
    FROM {form_items} i JOIN {forms} f ON f.id = i.form
"""

SUPER_ANSWERS = """
    SELECT a.id, r.id AS response_id, r.ip_address, r.landed, r.submitted, r.form AS form_id, f.title AS form_title,
           a.sequence, a.field AS field_id, i.name AS field_name, i.parent_id AS field_parent_id,
           i.parent_name AS field_parent_name, i.position, i.type, i.title AS field_title,
           i.description AS field_description, a.data_type_hint, a.answer
    FROM {responses} r
    JOIN {forms} f ON f.id = r.form
    LEFT JOIN ({answers} a JOIN {form_items} i ON i.id = a.field) ON a.response = r.id
"""

NPS = f"""
    WITH per_item AS (
        SELECT form_id, field_id, {_expand_for_counts("sum(#) AS #")}, min(submitted) AS first, max(submitted) AS last,
               count(score) AS numbers, sum(score) AS sum, var_pop(score) AS variance
        FROM ({_SCORED_SQL}) GROUP BY form_id, field_id
    ),
    named AS (
        SELECT *, try_divide(sum(sum) OVER namesakes, sum(numbers) OVER namesakes) AS common_mean
        FROM per_item JOIN ({_QUESTIONS_SQL}) USING (form_id, field_id)
        WINDOW namesakes AS (PARTITION BY form_id, field_name)
    )
    SELECT form_id, field_name, min(first) AS first, max(last) AS last, min_by(type, field_id) AS type,
           min_by(form_title, field_id) AS form_title, min_by(field_title, field_id) AS field_title,
           try_divide(sum(promoters) - sum(detractors), sum(total)) AS nps, {_expand_for_counts("sum(#) AS #")},
           try_divide(sum(sum), sum(numbers)) AS average,
           sqrt(try_divide(sum(numbers * (variance + pow(try_divide(sum, numbers) - common_mean, 2))), sum(numbers)))
               AS std_deviation
    FROM named GROUP BY form_id, field_name
"""

# Running counts are computed within each second, across the seconds of each day and across the days of each question.
# This limits skew: no window partition holds all answers to a popular question.
NPS_DAILY = f"""
    WITH timed AS (
        SELECT *, date(submitted) AS day, hour(submitted) * 3600 + minute(submitted) * 60 + second(submitted) AS tick
        FROM ({_SCORED_SQL})
    ),
    ticks AS (
        SELECT form_id, field_id, day, tick, {_expand_for_counts("sum(#) AS #")} FROM timed GROUP BY ALL
    ),
    days AS (
        SELECT form_id, field_id, day, {_expand_for_counts("sum(#) AS #")} FROM ticks GROUP BY ALL
    ),
    within_tick AS (
        SELECT form_id, field_id, day, tick, answer_id, submitted, {_expand_for_counts("sum(#) OVER so_far AS #")} FROM timed
        WINDOW so_far AS (
            PARTITION BY form_id, field_id, day, tick ORDER BY submitted, response, answer_id ROWS UNBOUNDED PRECEDING
        )
    ),
    before_tick AS (
        SELECT form_id, field_id, day, tick, {_expand_for_counts("(sum(#) OVER so_far) - # AS #")} FROM ticks
        WINDOW so_far AS (PARTITION BY form_id, field_id, day ORDER BY tick)
    ),
    before_day AS (
        SELECT *, {_expand_for_counts("(sum(#) OVER so_far) - # AS earlier_#")} FROM days
        WINDOW so_far AS (PARTITION BY form_id, field_id ORDER BY day)
    ),
    running AS (
        SELECT answer_id, form_id, field_name, submitted, type, form_title, field_title, {_expand_for_counts("d.#")},
               {_expand_for_counts("d.earlier_# + t.# + w.# AS all_#")}
        FROM before_day d
        JOIN ({_QUESTIONS_SQL}) USING (form_id, field_id)
        JOIN before_tick t USING (form_id, field_id, day)
        JOIN within_tick w USING (form_id, field_id, day, tick)
    )
    SELECT answer_id, form_id, field_name, submitted AS date, type, form_title, field_title,
           try_divide(promoters - detractors, total) AS nps_ofdate, {_expand_for_counts("#")},
           try_divide(all_promoters - all_detractors, all_total) AS nps_cumulative,
           all_detractors AS detr_cumulative, all_passives AS pass_cumulative,
           all_promoters AS prom_cumulative, all_total AS totl_cumulative
    FROM running
"""

VIEWS = {"super_answers": SUPER_ANSWERS, "nps": NPS, "nps_daily": NPS_DAILY}
