"""Report queries that read the stored views by name, so a session only needs access to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formlake.warehouse.tables import CatalogTables

_LOOKUP_QUERIES = {
    "super_answers": "SELECT form_id, field_name, count(*) AS answer_rows FROM {} GROUP BY form_id, field_name",
    "nps": "SELECT form_id, field_name, total, nps FROM {}",
    "nps_daily": """
        SELECT form_id, field_name, count(*) AS series_rows,
               max(struct(date, totl_cumulative, answer_id, nps_ofdate, nps_cumulative)) AS latest
        FROM {} GROUP BY form_id, field_name
    """,
}


def tracked_overview(catalog: CatalogTables, tracked_df: DataFrame) -> DataFrame:
    """Return view row counts, NPS and the latest data point per distinct ``(form_id, field_name)`` in ``tracked_df``.

    Keys containing a null are dropped, and keys missing from the views get zero counts and a null score. Ties for the
    latest data point are broken by the highest cumulative answer count, then by the highest answer id.
    """
    overview_df = tracked_df.select("form_id", "field_name").dropna().distinct()
    for view, query in _LOOKUP_QUERIES.items():
        metrics_df = catalog.spark.sql(query.format(catalog.full_name(view)))
        overview_df = overview_df.join(metrics_df, ["form_id", "field_name"], "left")
    latest_exprs = (
        f"latest.{name} AS last_{name}"
        for name in ("date", "nps_ofdate", "nps_cumulative")
    )
    count_cols = ["answer_rows", "series_rows", "total"]
    return overview_df.selectExpr(
        "form_id", "field_name", *count_cols, "nps", *latest_exprs
    ).fillna(0, count_cols)
