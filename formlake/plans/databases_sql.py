"""DuckDB reference query for the SQL database import job. Tests compare job output against it."""

IMPORT_SQL_DATABASE = """
    SELECT 'responses' AS table_name, id, form, agent AS content, landed, submitted FROM responses
    UNION ALL SELECT 'answers', id, form, answer, NULL, NULL FROM answers
    UNION ALL SELECT 'form_items', id, form, title, NULL, NULL FROM form_items
    UNION ALL SELECT 'forms', id, id, title, NULL, NULL FROM forms
"""
