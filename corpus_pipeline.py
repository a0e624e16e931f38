"""Training data pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
preserve the schema of ``docs``, including any extra columns. Every stage processes texts of any length without
truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.llm import decontamination, language, mixing, near_duplicates
from formlake.llm.jobs import MIX_TARGET, read_table, round_trip_token_files
from formlake.scratch import Scratch
from formlake.session import apply_defaults


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot classify confidently.

    Null or empty texts, texts with no letters and ties between two languages are dropped. Rows with a null id or
    language are excluded from training but still classified. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Null or empty texts and rows with a null id are never clustered and are kept. Rows with the same id and text
    are deduplicated to one row.
    """
    apply_defaults(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Matching uses only the text, so duplicate rows are kept or dropped together. Null or empty texts are kept, and
    null or empty items never match. Items shorter than five words are ignored because they may be common phrases.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones (at most one extra copy per document), preserving total size.

    A null or empty text counts as one token, and a null source is treated as a separate source. Sources of equal size
    get equal weights. Rows with the same source and id, including a null id, are sampled together.
    """
    apply_defaults(spark)
    return mixing.plan_mix(docs, MIX_TARGET).apply_to(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, read them back and return each row's position, checksum and token ids.

    A null or empty text yields only the end token. Rows with a null id sort first. Rows with duplicate ids are all
    written, ordered by text checksum. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return round_trip_token_files(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.advance("docs", stage(spark, docs, sf_dir))
    return docs
