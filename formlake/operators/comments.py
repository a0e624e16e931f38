"""Extract free-text comments, their associated scores and their recurring themes.

Comments tend to state the subject before the opinion: "the checkout felt slow". A language's *subjects* are therefore
inferred as the terms that often start a sentence, which linking verbs and adverbs never do. Subjects that usually
co-occur form one theme. The method is count-based, so the result doesn't depend on partitioning or a random seed. Each
term is paired only with the first term (the opener) of its sentence, so the cost is linear in the size of the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions.json_text import let
from formlake.functions.keys import fingerprint
from formlake.functions.scores import (
    NPS_COUNT_COLUMNS,
    RECOMMENDATION_TYPES,
    count_buckets,
    net_promoter_score,
    sum_buckets,
)
from formlake.functions.values import as_number, words
from formlake.operators.graphs import connected_components
from formlake.operators.relational import first_per_key, look_up
from formlake.schemas import Tables
from formlake.scratch import Scratch

NO_THEME = ""

_THEME_KEY_COLUMNS = ["theme", "language"]
# Placeholders that software writes for a missing answer or an undecodable character.
_NULL_PLACEHOLDERS = ("null", "none", "nan", "undefined", "\ufffd")
_SENTENCE_END = r"[.!?;…。！？\n]++"

# A subject must be the opener of at least this share of the sentences that contain it.
_MIN_OPENER_SHARE = 0.2
# A subject is a sentiment term if the NPS of its comments differs from its language's by this much beyond sampling error.
_SENTIMENT_GAP = 0.4
# A keyword must appear in at least this share of its theme's sentences, and be this many times more frequent there
# than in the other sentences of its language.
_MIN_SHARE = 0.25
_MIN_LIFT = 2


def comments(
    tables: Tables, question_types: Sequence[str] = ("long_text",)
) -> DataFrame:
    """Return ``(id, submitted, text, score)`` for submitted answers to questions of the given types.

    ``score`` is the response's lowest answer to a 0 to 10 question, or null if it has none.
    """

    def filter_answers_by_type(*types: str) -> DataFrame:
        items = tables.form_items.filter(F.col("type").isin(*types)).selectExpr(
            "id AS field"
        )
        return tables.answers.filter(F.col("answer").isNotNull()).join(
            items, "field", "left_semi"
        )

    lowest_scores = (
        filter_answers_by_type(*RECOMMENDATION_TYPES)
        .filter(F.col("data_type_hint") == "number")
        .groupBy("response")
        .agg(F.min(as_number(F.col("answer"))).alias("score"))
    )
    submissions = tables.responses.selectExpr("id AS response", "submitted").dropna()
    return (
        filter_answers_by_type(*question_types)
        .join(submissions, "response")
        .join(lowest_scores, "response", "left")
        .selectExpr("id", "submitted", "answer AS text", "score")
    )


def themes(
    comments: DataFrame,
    languages: Sequence[str] = ("english", "portuguese", "spanish", "german", "french"),
    keywords: int = 4,
    min_share: float = 0.002,
) -> DataFrame:
    """Return each recurring ``theme`` per language, named after its most frequent subject, with keywords, size and NPS.

    A comment's language is the one in ``languages`` with the most stop word matches, or ``other``. Its theme is that of
    the first subject it mentions. Sentiment terms, as in "great service", are used only if there is no other subject.
    A theme is recurring if it covers at least ``min_share`` of all comments, and at least two. Comments without such a
    theme are grouped under :data:`NO_THEME`, so each is counted exactly once.
    """
    spark = comments.sparkSession
    with Scratch(spark, "themes") as scratch:
        distinct_texts = scratch.keep(_aggregate_distinct_texts(comments, languages))
        total_comments = distinct_texts.agg(F.sum("comments")).first()[0] or 1
        min_count = F.lit(max(min_share * total_comments, 2))
        occurrences = _uses(distinct_texts)
        pairs = scratch.keep(
            occurrences.dropna(subset="term")
            .groupBy("language", "opener", "term")
            .agg(*_sum_comment_counts())
        )
        terms = scratch.keep(_term_statistics(pairs))
        subjects = terms.filter(
            F.col("opens") >= F.greatest(min_count, _MIN_OPENER_SHARE * F.col("uses"))
        )
        subjects = scratch.keep(_with_themes(subjects, pairs))

        candidates = occurrences.join(
            subjects.select("language", "term", "theme", "is_verdict"),
            ["language", "term"],
            "left",
        )
        sort_keys = [F.isnull("theme"), "is_verdict", "place"]
        theme_counts = (
            first_per_key(candidates, ["wording"], sort_keys)
            .groupBy(*_THEME_KEY_COLUMNS)
            .agg(*_sum_comment_counts())
        )
        is_recurring = F.col("theme").isNotNull() & (F.col("comments") >= min_count)
        theme_counts = theme_counts.groupBy(
            *(F.when(is_recurring, F.col(key)).alias(key) for key in _THEME_KEY_COLUMNS)
        ).agg(*_sum_comment_counts())

        with_keywords = theme_counts.join(
            _extract_keywords(pairs, terms, subjects, keywords),
            _THEME_KEY_COLUMNS,
            "left",
        )
        share = (F.col("comments") / total_comments).alias("share")
        columns = [
            "theme",
            "language",
            "keywords",
            "comments",
            share,
            *NPS_COUNT_COLUMNS,
            net_promoter_score().alias("nps"),
        ]
        return Scratch(spark, "themes").keep(
            with_keywords.fillna({"theme": NO_THEME, "keywords": ""}).select(*columns)
        )


def _sum_comment_counts() -> list[Column]:
    return [F.sum("comments").alias("comments"), *sum_buckets()]


def _aggregate_distinct_texts(
    comments: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return one row per distinct text with its counts, ``language`` and ``uses`` (space-separated opener-term pairs)."""
    stop_words = {
        name: StopWordsRemover.loadDefaultStopWords(name) for name in languages
    }
    ignored_words = sorted(
        {*chain.from_iterable(stop_words.values()), *_NULL_PLACEHOLDERS}
    )

    def pair_with_opener(sentence: Column) -> Column:
        terms = F.filter(
            words(sentence),
            lambda word: ~word.isin(ignored_words) & (F.octet_length(word) > 1),
        )
        return let(
            terms,
            lambda tokens: F.transform(
                tokens, lambda term: F.concat_ws(" ", tokens[0], term)
            ),
        )

    def count_stop_word_matches(tokens: Column) -> Column:
        stop_word_arrays = (
            F.split(F.lit(" ".join(word_list)), " ")
            for word_list in stop_words.values()
        )
        return F.array(
            F.lit(0),
            *(
                F.size(F.array_intersect(word_array, tokens))
                for word_array in stop_word_arrays
            ),
        )

    text = F.coalesce("text", F.lit(""))
    language_index = let(
        let(words(text), count_stop_word_matches),
        lambda counts: F.array_position(counts, F.array_max(counts)),
    )
    grouped = comments.withColumn("answered", F.col("score").isNotNull()).groupBy(
        text.alias("text")
    )
    return grouped.agg(F.count("*").alias("comments"), *count_buckets()).select(
        fingerprint("text").alias("wording"),
        F.element_at(F.lit(["other", *languages]), language_index.cast("int")).alias(
            "language"
        ),
        F.array_distinct(
            F.flatten(F.transform(F.split("text", _SENTENCE_END), pair_with_opener))
        ).alias("uses"),
        "comments",
        *NPS_COUNT_COLUMNS,
    )


def _uses(distinct_texts: DataFrame) -> DataFrame:
    """Explode texts into ``(opener, term)`` rows with their position (``place``); a text without terms gets a null term."""
    exploded = distinct_texts.select(
        "wording",
        "language",
        "comments",
        *NPS_COUNT_COLUMNS,
        F.posexplode_outer("uses").alias("place", "use"),
    )
    pair_columns = {
        "opener": F.substring_index("use", " ", 1),
        "term": F.substring_index("use", " ", -1),
    }
    return exploded.withColumns(pair_columns).drop("use")


def _term_statistics(pairs: DataFrame) -> DataFrame:
    """Compute each term's ``uses`` and ``opens`` counts, its language's ``sentences`` and the sentiment flag ``is_verdict``."""
    opener_count = F.sum(
        F.when(F.col("opener") == F.col("term"), F.col("comments")).otherwise(0)
    )
    terms = pairs.groupBy("language", "term").agg(
        opener_count.alias("opens"), *_sum_comment_counts()
    )
    language_stats = (
        pairs.filter("opener = term").groupBy("language").agg(*_sum_comment_counts())
    )
    language_stats = language_stats.select(
        "language",
        F.col("comments").alias("sentences"),
        net_promoter_score().alias("usual_nps"),
    )
    # The standard error of an NPS over n scores is at most 1 / sqrt(n).
    nps_gap = F.abs(net_promoter_score() - F.col("usual_nps")) - F.try_divide(
        F.lit(2), F.sqrt("total")
    )
    is_sentiment = F.coalesce(nps_gap >= _SENTIMENT_GAP, F.lit(False)).alias(
        "is_verdict"
    )
    joined = look_up(terms, language_stats, ["language"])
    return joined.select(
        "language",
        "term",
        F.col("comments").alias("uses"),
        "opens",
        "sentences",
        is_sentiment,
    )


def _with_themes(subjects: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each subject a ``theme`` using connected components.

    A subject is linked to those with the same ``is_verdict`` flag that appear in most of the sentences it starts.
    """

    def make_node_id(term_column: str) -> Column:
        return F.concat_ws(" ", "language", term_column)

    openers = subjects.selectExpr("language", "term AS opener", "opens", "is_verdict")
    frequent_pairs = pairs.join(openers, ["language", "opener"]).filter(
        "opener != term AND 2 * comments > opens"
    )
    edges = frequent_pairs.join(
        subjects, ["language", "term", "is_verdict"], "left_semi"
    )
    components = connected_components(
        edges.select(make_node_id("opener").alias("a"), make_node_id("term").alias("b"))
    )
    clustered = subjects.withColumn("node", make_node_id("term")).join(
        components, "node", "left"
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "node"))
    theme_names = clustered.groupBy("root").agg(
        F.min_by("term", F.struct(-F.col("opens"), "term")).alias("theme")
    )
    return look_up(clustered, theme_names, ["root"]).select(*subjects.columns, "theme")


def _extract_keywords(
    pairs: DataFrame, terms: DataFrame, subjects: DataFrame, max_keywords: int
) -> DataFrame:
    """Return each theme's top keywords: terms that are frequent in sentences its subjects start and rare elsewhere."""
    candidates = (
        pairs.join(
            subjects.selectExpr("language", "term AS opener", "theme"),
            ["language", "opener"],
        )
        .groupBy(*_THEME_KEY_COLUMNS, "term")
        .agg(F.sum("comments").cast("double").alias("inside"))
        .join(terms, ["language", "term"])
        .transform(
            look_up,
            subjects.groupBy(*_THEME_KEY_COLUMNS).agg(F.sum("opens").alias("size")),
            _THEME_KEY_COLUMNS,
        )
        .filter(F.col("inside") >= _MIN_SHARE * F.col("size"))
        .filter(
            F.expr("inside * (sentences - size)")
            >= _MIN_LIFT * F.expr("(uses - inside) * size")
        )
    )
    rank_window = Window.partitionBy(*_THEME_KEY_COLUMNS).orderBy(
        F.desc(F.col("inside") ** 2 / F.col("uses")), "term"
    )
    ranked = candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= max_keywords
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return ranked.groupBy(*_THEME_KEY_COLUMNS).agg(
        F.array_join(sorted_terms, ", ").alias("keywords")
    )
