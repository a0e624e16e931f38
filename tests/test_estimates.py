"""Tests that compare sketches with exact aggregates and evaluate models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from formlake.operators import comments, models, sketches
from formlake.plans import answers, predictions, visits
from formlake.schemas import RESPONSES
from formlake.session import create_small_dataframe
from formlake.sources.folder import TableFolder
from tests.support import assert_same_rows, ts, make_df, collect_dicts, run_sql

COMMENT_COLUMNS = "id string, submitted timestamp_ntz, text string, score double"


def area_under_curve(predicted):
    labeled = pd.DataFrame([row for row in predicted if row["actual"] is not None])
    positives = labeled["actual"].sum()
    rank_sum = labeled["probability"].rank()[labeled["actual"]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labeled) - positives)
    )


def test_approx_distinct_visitors_are_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT scope, scope_id, count(*) AS landings, count(DISTINCT ip_address) AS visitors FROM (
            SELECT ip_address, unnest(['form', 'workspace', 'all']) AS scope,
                   unnest([form, coalesce(workspace, ''), '']) AS scope_id
            FROM responses LEFT JOIN forms ON forms.id = form WHERE ip_address IS NOT NULL
        ) GROUP BY ALL ORDER BY ALL
        """,
    )
    for row, expected in zip(
        sorted(visits.approx_distinct_visitors(spark, folder).collect()),
        exact,
        strict=True,
    ):
        assert row[:3] == (
            expected["scope"],
            expected["scope_id"],
            expected["landings"],
        )
        assert row.visitors == pytest.approx(expected["visitors"], rel=0.05)


def test_approx_completion_quantiles_are_within_rank_error(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT form, list_sort(list(date_diff('second', landed, submitted))) AS durations
        FROM responses WHERE landed IS NOT NULL AND submitted IS NOT NULL GROUP BY form ORDER BY form
        """,
    )
    for row, expected in zip(
        sorted(visits.approx_completion_quantiles(spark, folder).collect()),
        exact,
        strict=True,
    ):
        durations = expected["durations"]
        assert (row.form, row.duration_count) == (expected["form"], len(durations))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - quantile * len(durations)) <= 0.01 * len(durations) + 1
                for rank in ranks
            )


def test_approx_frequent_answers_respect_support_threshold(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT data_type_hint, answer, count(*) AS n, sum(n) OVER (PARTITION BY data_type_hint) AS total
        FROM answers WHERE data_type_hint IS NOT NULL AND answer IS NOT NULL GROUP BY 1, 2
        """,
    )
    estimates = {
        row[:2]: row for row in answers.approx_frequent_answers(spark, folder).collect()
    }
    for expected in exact:
        if row := estimates.pop((expected["data_type_hint"], expected["answer"]), None):
            assert row.tag_total == expected["total"]
            assert (
                abs(row.estimate - expected["n"])
                <= 0.005 * expected["total"]
                <= expected["n"]
            )
        else:
            assert expected["n"] < 0.01 * expected["total"]
    assert not estimates


def test_finds_frequent_answers_in_high_cardinality_data(spark):
    answer_col = F.expr(
        "CASE WHEN id < 3000 THEN 'burst' WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' END"
    )
    df = spark.range(0, 300_000, numPartitions=6).select(
        F.lit("text").alias("data_type_hint"),
        F.coalesce(answer_col, F.col("id").cast("string")).alias("answer"),
    )
    estimates = {
        row.answer: row.estimate
        for row in sketches.estimate_frequent_answers(df).collect()
    }
    assert estimates == pytest.approx({"burst": 3000, "": 2970}, abs=750)


def test_predicts_submissions_without_label_leakage(spark, sample_folder):
    predicted = collect_dicts(predictions.predict_submission(spark, sample_folder))
    holdout_sql = "SELECT id, form, submitted IS NOT NULL AS actual FROM responses WHERE landed >= '2024-03-01'"
    outcomes = [
        {column: row[column] for column in ("id", "form", "actual")}
        for row in predicted
    ]
    assert_same_rows(outcomes, run_sql(sample_folder, holdout_sql))
    assert area_under_curve(predicted) > 0.68

    responses_df = TableFolder(spark, sample_folder).read("responses")
    masked_df = responses_df.withColumn(
        "submitted", F.expr("if(landed < '2024-03-01', submitted, NULL)")
    )
    masked_predictions_df = models.predict_submission(masked_df, ts("2024-03-01"))
    assert_same_rows(
        masked_predictions_df, (row | {"actual": False} for row in predicted)
    )


@pytest.mark.parametrize(
    "past", [[], [{"id": "old", "form": "F", "landed": ts("2024-01-01")}]]
)
def test_predicts_probability_with_empty_or_single_class_training_data(spark, past):
    df = make_df(
        spark,
        RESPONSES,
        [*past, {"id": "new", "form": "G", "landed": ts("2024-03-01")}, {"id": "lost"}],
    )
    (row,) = models.predict_submission(df, ts("2024-03-01")).collect()
    assert row.id == "new" and 0 < row.probability <= 0.5


def test_models_work_in_a_session_that_has_used_an_observation(spark, odd_folder):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}
    assert predictions.predict_submission(session, odd_folder).collect()
    assert predictions.comment_topics(session, odd_folder).collect()


def test_predicts_detractors_on_held_out_comments(spark, large_sample_folder):
    predicted = collect_dicts(
        predictions.predict_detractor_comments(spark, large_sample_folder)
    )
    assert area_under_curve(predicted) > 0.8
    assert all(0 <= row["probability"] <= 1 for row in predicted)


def test_detractor_prediction_depends_only_on_comment_text(spark):
    # The comments are synthetic test data.
    training_examples = [
        ("good", 10.0),
        ("not good", 1.0),
        ("bad", 2.0),
        ("not bad", 9.0),
    ] * 20
    rows = [
        (f"past{n}", ts("2024-01-01"), text, score)
        for n, (text, score) in enumerate(training_examples)
    ]
    rows += [
        ("unscored", ts("2024-01-01"), "Not good", None),
        ("later", ts("2024-03-01"), "Not good", 10.0),
        ("pleased", ts("2024-03-01"), "filler " * 5000 + "not bad", 9.0),
        ("blank", ts("2024-03-01"), "", 0.0),
    ]
    predicted = models.predict_detractors(
        create_small_dataframe(spark, rows, COMMENT_COLUMNS), ts("2024-03-01")
    ).collect()
    probabilities = {row.id: row.probability for row in predicted}
    actual = {row.id: row.actual for row in predicted}
    assert actual == {"unscored": None, "later": False, "pleased": False, "blank": True}
    assert (
        probabilities["unscored"]
        == probabilities["later"]
        > probabilities["blank"]
        > probabilities["pleased"]
    )


def test_recovers_known_themes_and_their_nps(spark):
    # The comments are synthetic test data.
    rng = random.Random(4)
    keywords_by_score = {
        2.0: ["courier", "late", "parcel", "van"],
        10.0: ["helpful", "kind", "phone", "staff"],
    }
    rows = [
        (f"{score}-{n}", None, "The " + " and ".join(rng.sample(words, 3)), score)
        for score, words in keywords_by_score.items()
        for n in range(30)
    ]
    rows += [("blank", None, "", None), ("filler", None, "It seemed null", 7.0)]
    themes = comments.themes(
        create_small_dataframe(spark, rows, COMMENT_COLUMNS)
    ).collect()
    assert sorted(
        (row.nps, row.comments, sorted(row.keywords.split(", "))) for row in themes
    ) == [
        (-1.0, 30, keywords_by_score[2.0]),
        (0.0, 2, [""]),
        (1.0, 30, keywords_by_score[10.0]),
    ]


def collect_themes(spark, texts):
    rows = [(str(i), None, text, None) for i, text in enumerate(texts)]
    return comments.themes(
        create_small_dataframe(spark, rows, COMMENT_COLUMNS), keywords=2
    ).collect()


def test_finds_low_frequency_theme_in_large_vocabulary(spark):
    # The comments are synthetic test data.
    frequent_terms = " ".join(
        "zq" + "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    )
    themes = collect_themes(spark, [frequent_terms] * 5 + ["mouldy crate"] * 2)
    assert len(frequent_terms.split()) > 5000
    assert sorted((row.comments, row.keywords) for row in themes) == [
        (2, "crate, mouldy"),
        (5, "zqaaa, zqaab"),
    ]


def test_separates_themes_within_each_language(spark):
    # The comments are synthetic test data.
    english = [
        f"The {subject} seemed {adjective}"
        for subject in ("parcel courier", "phone staff")
        for adjective in ("slow", "fine")
    ]
    subjects = "aplicativo móvel", "orçamento final"
    portuguese = [
        f"O {subject} continua {adjective}"
        for subject in subjects
        for adjective in ("lento", "bom")
    ]
    assert sorted(
        (row.language, row.keywords)
        for row in collect_themes(spark, english * 20 + portuguese * 3)
    ) == [
        ("english", "courier, parcel"),
        ("english", "phone, staff"),
        ("portuguese", "aplicativo, móvel"),
        ("portuguese", "final, orçamento"),
    ]


def test_learns_linking_and_sentiment_words_in_unknown_language(spark):
    # The comments are synthetic test data in an invented language.
    subjects = ("borvat", "kelmi", "zunor")
    verbs = ("istu", "varne")
    sentiment_scores = {"plim": 10.0, "grosk": 1.0}
    examples = [
        (f"{subject} {verb} {adjective}", sentiment_scores[adjective])
        for subject, verb, adjective in product(subjects, verbs, sentiment_scores)
    ] * 10
    examples += [
        (f"{adjective.title()} {subject}!", sentiment_scores[adjective])
        for subject, adjective in product(subjects, sentiment_scores)
    ] * 10
    examples += [("Plim", 10.0)] * 3 + [
        ("Zunor istu grosk. Kelmi varne plim", 7.0),
        ("Once. " * 500, 7.0),
        (None, None),
    ]
    df = create_small_dataframe(
        spark,
        [(str(i), None, *example) for i, example in enumerate(examples)],
        COMMENT_COLUMNS,
    )
    themes = (
        comments.themes(df.repartition(5)).select("theme", "comments", "nps").collect()
    )
    assert sorted(themes) == [
        ("", 2, 0),
        ("borvat", 60, 0),
        ("kelmi", 60, 0),
        ("plim", 3, 1),
        ("zunor", 61, 0),
    ]


def test_empty_input_returns_no_themes(spark):
    assert collect_themes(spark, []) == []


def test_assigns_each_comment_to_exactly_one_theme(spark, folder):
    (expected,) = run_sql(
        folder,
        """
        SELECT count(answer) AS comments FROM answers JOIN form_items i ON i.id = field
        JOIN responses r ON r.id = response WHERE type IN ('long_text', 'short_text') AND submitted IS NOT NULL
        """,
    )
    themes = predictions.comment_topics(spark, folder).collect()
    assert sum(row.comments for row in themes) == expected["comments"]
    assert sum(row.share for row in themes) == pytest.approx(1)
