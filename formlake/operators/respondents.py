"""Identity resolution: find responses that come from the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions.keys import fingerprint
from formlake.functions.times import seconds_between
from formlake.functions.values import lower_ascii
from formlake.operators.answers import user_ids
from formlake.operators.graphs import connected_components
from formlake.operators.relational import look_up, union_all
from formlake.scratch import Scratch


def find_repeated_submissions(responses: DataFrame, answers: DataFrame) -> DataFrame:
    """Find submissions with the same form, network and visible answers as an earlier one.

    Each response's answer set is reduced to a 128-bit fingerprint, the XOR of the hashes of its
    distinct answers. This is order-independent and avoids shuffling answer text.
    """
    hash_columns = ["low", "high"]
    fingerprints = (
        answers.filter(~F.col("data_type_hint").eqNullSafe("hidden"))
        .select(
            F.col("response").alias("id"),
            fingerprint("field", "answer").alias("member"),
        )
        .select("id", "member.*")
        .distinct()
        .groupBy("id")
        .agg(*(F.bit_xor(column).alias(column) for column in hash_columns))
    )
    submissions = (
        responses.select("id", "form", "ip_address", "submitted")
        .dropna()
        .join(fingerprints, "id")
    )
    dedup_keys = ["form", "ip_address", *hash_columns]
    originals = (
        submissions.groupBy(*dedup_keys)
        .agg(
            F.min(F.struct("submitted", "id")).alias("original"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return (
        look_up(submissions, originals, dedup_keys)
        .filter(F.col("id") != F.col("original.id"))
        .select(
            "id",
            "form",
            F.col("original.id").alias("original_id"),
            seconds_between(F.col("original.submitted"), F.col("submitted")).alias(
                "seconds_after"
            ),
        )
    )


def extract_identifiers(
    responses: DataFrame, answers: DataFrame, form_items: DataFrame
) -> DataFrame:
    """Return ``(id, kind, value)`` for each user id and email address in a stored response."""
    emails = answers.filter(F.col("data_type_hint") == "email").select(
        F.col("response").alias("id"),
        F.lit("email").alias("kind"),
        lower_ascii(F.trim("answer")).alias("value"),
    )
    users = user_ids(answers, form_items).selectExpr(
        "response AS id", "'user' AS kind", "user_id AS value"
    )
    return (
        union_all([users, emails])
        .filter(F.col("value") != "")
        .join(responses, "id", "left_semi")
    )


def group_respondents(
    responses: DataFrame, answers: DataFrame, form_items: DataFrame
) -> DataFrame:
    """Group responses that are transitively linked by shared identifiers.

    Each identifier is represented by its smallest response id (its hub), so a widely shared
    placeholder value adds only one edge per response. Only responses with several identifiers connect
    hubs, which leaves a much smaller graph for the connected components algorithm.
    """
    scratch = Scratch(responses.sparkSession, "respondents")
    identifiers = scratch.keep(extract_identifiers(responses, answers, form_items))
    hubs = identifiers.groupBy("kind", "value").agg(F.min("id").alias("hub"))
    response_hubs = scratch.keep(
        look_up(identifiers, hubs, ["kind", "value"]).select("id", "hub")
    )

    min_hubs = response_hubs.groupBy("id").agg(F.min("hub").alias("node"))
    edges = look_up(response_hubs, min_hubs, ["id"]).selectExpr("hub AS a", "node AS b")
    grouped_hubs = (
        min_hubs.groupBy("node")
        .count()
        .join(connected_components(edges), "node", "left")
        .withColumn("group_id", F.coalesce("root", "node"))
    )
    group_sizes = grouped_hubs.groupBy("group_id").agg(
        F.sum("count").alias("group_size")
    )
    groups = look_up(grouped_hubs, group_sizes, ["group_id"])
    return min_hubs.join(groups, "node").select("id", "group_id", "group_size")
