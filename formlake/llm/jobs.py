"""Prebuilt jobs over a folder of ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables.

Each job takes ``(spark, folder)``, applies one operator to a full table and returns the result for every document,
page or vector. Output files are written to scratch space; call the operator directly to persist them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    rule_ensemble,
    secret_scan,
    token_files,
    toxicity,
    warc,
    whitening,
)
from formlake.llm.examples import in_fold
from formlake.llm.fill_in_middle import FillInMiddle
from formlake.llm.minhash import MinHash
from formlake.llm.text_statistics import statistics
from formlake.llm.vector_search import TopKSearch
from formlake.llm.vectors import FixedPointQuantiser
from formlake.scratch import Scratch
from formlake.session import QUERY_DEFAULTS, TEXT_SCAN_DEFAULTS, apply_defaults

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Both score thresholds are inclusive.
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
# Weight sources as uniformly as possible while repeating at most 25% of any source.
MIX_TARGET = mixing.MixTarget(entropy=1.0, max_epochs=1.25)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_defaults(spark, QUERY_DEFAULTS | TEXT_SCAN_DEFAULTS)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def round_trip_token_files(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Write ``docs`` as token files and read back ``(doc_id, start, n_tokens, ids_crc32)`` and optionally ``ids``."""
    spark = docs.sparkSession
    path = Scratch(spark, "tokens").path
    token_files.write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return token_files.read_checksums(spark, path, with_ids)


def export_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return each document's offset, token count and a checksum of the ids read back."""
    return round_trip_token_files(
        read_table(spark, folder, "documents"), tokenizer_dir, with_ids=False
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives, deduplicating identical payloads, and return the records read back."""
    path = f"{Scratch(spark, 'warc').path}/archives"
    warc.write_archives(warc.page_chunks(read_table(spark, folder, "pages")), path)
    return warc.page_records(warc.read_chunks(spark, path))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 80% Jaccard similarity over four-word shingles."""
    return near_duplicates.components(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = language.fit(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans and counts by kind. ``base_sha256`` hashes the spans matched by format."""
    findings = F.col("found")
    formats = list(secret_scan.SECRET_FORMATS)
    docs = read_table(spark, folder, "documents")

    def filter_by_kind(*kinds: str):
        return F.filter(findings, lambda finding: finding.kind.isin(*kinds))

    return docs.select(
        "doc_id", secret_scan.SecretScanner().findings("text").alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in formats
        ),
        F.sha2(secret_scan.spans_as_text(filter_by_kind(*formats)), 256).alias(
            "base_sha256"
        ),
        secret_scan.spans_as_text(findings).alias("spans"),
        F.size(filter_by_kind("password")).cast("bigint").alias("n_password"),
        F.array_max(findings.log10_guesses).alias("max_log10_guesses"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the draws for a corpus-sized mix that downsamples large sources and upsamples small ones."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), MIX_TARGET).draws


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic. A third are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    predicted = (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        predicted,
        "found.n_windows",
        "found.toxic_windows",
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. A fifth are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = rule_ensemble.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    doc_stats = docs.select("doc_id", statistics("text").alias("counts"))
    scored = doc_stats.select(
        "doc_id",
        held_out.alias("held_out"),
        model.score_counts(F.col("counts")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing matched ``passages`` as ``item_id:start:end:edits``.

    Matches of items too short to be evidence of contamination are listed as ``phrases``.
    """

    def format_matches(column: str) -> Column:
        formatted = F.transform(
            column, lambda m: F.concat_ws(":", m.item_id, m.start, m.end, m.edits)
        )
        return F.array_join(formatted, ",").alias(column)

    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_matches(docs, benchmark).select(
        "doc.doc_id",
        (F.size("passages") > 0).alias("contaminated"),
        F.size("passages").alias("n_passages"),
        F.array_min("passages.edits").alias("fewest_edits"),
        format_matches("passages"),
        format_matches("phrases"),
    )


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the quality thresholds for its language and source, and list the failed rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.evaluate_rules(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantising to 8 fractional bits."""
    embeddings = read_table(spark, folder, "embeddings")
    return TopKSearch(5, FixedPointQuantiser(256)).between(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings
    )


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with checksums of the transformed and restored text."""
    fim = FillInMiddle()
    return fim.apply_to(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fim.restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten embeddings on the top 8 components, quantising to 10 fractional bits, and report the whitening error."""
    embeddings = read_table(spark, folder, "embeddings")
    model = whitening.fit(
        embeddings, 8, coding=FixedPointQuantiser(1024, offset=100_000)
    )
    output_columns = model.deviation("embedding").alias("deviation"), model.whiten(
        "embedding"
    ).alias("coordinates")
    whitened = Scratch(spark, "whitened").keep(
        embeddings.select("vec_id", *output_columns)
    )
    return whitened.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.size).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained).cast("array<double>"), "place").alias("explained"),
        F.lit(whitening.identity_error(whitened, "coordinates")).alias(
            "identity_error"
        ),
    )
