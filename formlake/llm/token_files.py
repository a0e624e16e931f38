"""Store token ids as Parquet list columns, optimized for reading a few documents or only their token counts.

A token directory contains two tables:

``tokens``
    One file per shard and one row per document, globally sorted by ascending ``doc_id``:
    ``doc_id, shard, begin, end, ids``. ``begin`` and ``end`` are token offsets within the shard.
``shards``
    One row per shard: ``shard, first, size``, where ``first`` is the shard's global token offset.
    It is written last, so its presence marks the directory as complete.
"""

from __future__ import annotations

import gc
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.batches import offsets, configure_text_processing, slices, encode_utf8
from formlake.llm.tokenizing import Encoder
from formlake.session import create_small_dataframe

_TOKENS_SCHEMA = "doc_id bigint, shard int, begin bigint, end bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, first bigint, size bigint"

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and layout settings for token files.

    ``dictionary`` encoding suits token ids, which have limited cardinality per row group; ``delta``
    suits vocabularies too large for a dictionary page. The other columns are monotonic and always
    delta-encoded. Readers prune row groups using statistics and pages using the page index, so
    ``page_bytes`` and ``page_rows`` control how much data is decoded to read one document.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.compression.codec.zstd.level": 1,
            # Version 2 pages delta-encode every integer column that has no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@lru_cache(maxsize=1)
def _get_cached_encoder(path: str, definition: str) -> Encoder:
    """Return the encoder shared by this worker's tasks writing to ``path``. A cache miss frees the old one first."""
    _free_encoder()
    return Encoder(definition)


def _free_encoder(
    batches: Iterator[pa.RecordBatch] = iter(()),
) -> Iterator[pa.RecordBatch]:
    _get_cached_encoder.cache_clear()
    gc.collect()
    _release_free_memory()
    return batches


def _release_free_memory() -> None:
    """Release unused pool memory that long-lived workers would otherwise retain from earlier batches or jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _encode_shard(
    path: str, definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _get_cached_encoder(path, definition.value)
    end_id_bytes = array("i", [end_id]).tobytes()
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        _release_free_memory()
        doc_ids = batch["doc_id"]
        for texts in slices(batch["text"], _BATCH_BYTES):
            packed = [ids + end_id_bytes for ids in encoder.encode_all(texts)]
            bounds = offsets([len(ids) // 4 for ids in packed])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[: len(texts)],
                    "shard": np.full(len(texts), shard_id, np.int32),
                    "begin": token_offset + bounds[:-1],
                    "end": token_offset + bounds[1:],
                    "ids": pa.ListArray.from_arrays(
                        bounds.astype(np.int32),
                        np.frombuffer(b"".join(packed), np.int32),
                    ),
                }
            )
            doc_ids = doc_ids[len(texts) :]
            token_offset = token_offset + bounds[-1]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize the full ``text`` of each row in ``docs``, append ``end_id`` and write a new token directory.

    Null or empty text produces only ``end_id``. Null document ids sort first. Rows with duplicate ids are
    all written, ordered by the CRC-32 of their text so that skewed ids are distributed across shards.
    Other columns are ignored, and empty input produces an empty dataset. Spark chooses the number of
    ``shards`` unless specified. Texts are shuffled once; token ids are never shuffled because offsets
    are stored relative to their shard.
    """
    spark = docs.sparkSession
    configure_text_processing(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    sort_keys = "doc_id", F.crc32("text")
    sharded_df = (
        texts_df.repartitionByRange(shards, *sort_keys)
        if shards
        else texts_df.repartitionByRange(*sort_keys)
    )
    encode = partial(_encode_shard, path, definition, end_id)
    encoded_df = sharded_df.sortWithinPartitions(*sort_keys, "text").mapInArrow(
        encode, _TOKENS_SCHEMA
    )
    encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    # Idle workers are reused round-robin, so two tasks per core free the encoder on every worker.
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        _free_encoder, "id bigint"
    ).count()
    definition.destroy()

    sizes = sorted(
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.max("end"))
        .collect()
    )
    shard_offsets = accumulate((size for _, size in sizes), initial=0)
    shard_rows = [
        (shard_id, offset, size)
        for (shard_id, size), offset in zip(sizes, shard_offsets)
    ]
    create_small_dataframe(spark, shard_rows, _SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` prune row groups and pages, and ``ids`` is read only when selected.
    """
    return _read_documents(spark, path, F.lit(True))


def read_positions(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the global token range ``[start, stop)`` as per-document slices ``(doc_id, start, ids)``."""
    shards_df = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    overlapping_df = shards_df.filter(
        (F.col("first") < stop) & (F.col("first") + F.col("size") > start)
    )
    min_shard, max_shard = overlapping_df.agg(
        F.min(F.struct("shard", "first")), F.max(F.struct("shard", "first"))
    ).first()
    predicate = F.lit(False)
    if min_shard and start < stop:
        shard_id = F.col("shard")
        predicate = (
            shard_id.between(min_shard.shard, max_shard.shard)
            & ((shard_id > min_shard.shard) | (F.col("end") > start - min_shard.first))
            & ((shard_id < max_shard.shard) | (F.col("begin") < stop - max_shard.first))
        )
    slice_start = F.greatest("start", F.lit(start))
    slice_length = F.least(stop - slice_start, F.col("n_tokens"))
    sliced_ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), slice_length.cast("int")
    )
    return _read_documents(spark, path, predicate).select(
        "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
    )


def _read_documents(spark: SparkSession, path: str, predicate: Column) -> DataFrame:
    tokens_df = (
        spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens").filter(predicate)
    )
    joined_df = tokens_df.join(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"), "shard"
    )
    return joined_df.selectExpr(
        "doc_id", "first + begin AS start", "end - begin AS n_tokens", "ids"
    )


def read_checksums(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)``, plus ``ids`` if ``with_ids`` is set.

    The checksum is the CRC-32 of the stored ids as little-endian 32-bit integers. The ids are streamed through
    Python once, in small batches, without Spark buffering a copy.
    """

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = (
                batch["ids"].values.to_numpy().astype("<i4", copy=False),
                batch["ids"].offsets.to_pylist(),
            )
            checksums = pa.array(
                [zlib.crc32(values[start:stop]) for start, stop in pairwise(bounds)],
                pa.int64(),
            )
            output_batch = batch.drop_columns("ids").append_column(
                "ids_crc32", checksums
            )
            yield (
                output_batch.append_column("ids", batch["ids"])
                if with_ids
                else output_batch
            )

    configure_text_processing(spark)
    output_schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return read_tokens(spark, path).mapInArrow(add_checksums, output_schema)
