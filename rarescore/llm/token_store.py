"""Token ids stored as ORC, one row per document in ascending ``doc_id`` order.

ORC packs the ids with its integer run-length encoding. Stripes are small so that a file can be
split across many tasks. Each stripe has a row index and Bloom filters on ``doc_id``, so a lookup
skips the files, stripes and row groups that cannot contain the document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarescore.errors import SettingsError
from rarescore.llm.batches import iter_sliced_batches
from rarescore.llm.documents import sanitize_text
from rarescore.llm.encoding import WordEncoder, encode_whole
from rarescore.operators.joins import lookup_join
from rarescore.operators.ranking import running_totals

# ``shard`` is the file index, and ``offset`` is the document's token offset within that file.
SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"

# Bytes of text to encode at a time. Larger slices have a lower proportion of distinct words.
SLICE_BYTES = 10 * 2**20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    stripe_bytes: int = 8 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each document without truncation, append ``end_id``, and write the ids as ORC.

    Null or empty text encodes to just ``end_id``. All rows are stored, including duplicates. Null
    ids sort first, and rows with the same id are ordered by text. Other columns are ignored, and
    empty input produces an empty store.

    Args:
        docs: The documents to tokenize.
        path: The output directory, which must not already exist.
        tokenizer_file: Path to a ``tokenizers`` library file. Only needed on the driver.
        end_id: The end-of-document token id.
        by_word: Encode each distinct word once, which is several times faster. The ids are
            identical for the tokenizers described in ``encoding``; other tokenizers are rejected.
        stripe_bytes: The ORC stripe size. A stripe is the smallest split that a task can read.
        index_stride: Rows per row index entry and per Bloom filter. Must be at least 1000.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not WordEncoder(tokenizer, {}).suits_tokenizer():
        raise SettingsError("this tokenizer gives other ids if it encodes word by word")
    # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (local_tokenizer, cache), tokens_written = broadcast_state.value, 0
        encode = (
            WordEncoder(local_tokenizer, cache).encode
            if by_word
            else partial(encode_whole, local_tokenizer)
        )
        for batch in iter_sliced_batches(batches, "text", SLICE_BYTES):
            ids = encode(batch["text"], end_id)
            offsets = ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )
            tokens_written += offsets[-1]
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_shard, SCHEMA
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 256,
        "orc.create.index": "true",
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        "maxRecordsPerFile": 0,
    }
    encoded.write.options(**options).orc(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Computing ``start`` does not read
    the token ids.
    """
    stored = spark.read.schema(SCHEMA).orc(path)
    shard_sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    cumulative_sizes = running_totals(shard_sizes, [], ["shard"], ["size"])
    shard_offsets = cumulative_sizes.selectExpr("shard", "running_size - size AS base")
    with_offsets = lookup_join(stored, shard_offsets, ["shard"], spread_by="offset")
    return with_offsets.selectExpr(
        "doc_id", "base + offset AS start", "n_tokens", "ids"
    )
