"""Queries that run the corpus operators on the tables in a directory, with standard parameters."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm import (
    curriculum,
    decontamination,
    extraction,
    language,
    passages,
    simhash,
    token_store,
    topk,
    wordpiece,
)
from rarescore.queries.common import resolve_output_folder
from rarescore.sources.tables import read_table, repartition_if_needed

# Schedules with mean weights 3, 1 and 2: decreasing, increasing and peaking at the midpoint.
SCHEDULE_ROTATION = [[4.5, 1.5], [0.5, 1.5], [1.0, 3.0, 1.0]]

END_OF_DOCUMENT = 1


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split. Documents with a null id are also held out."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the 80% training split and predict every document's language."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document quotes or paraphrases."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus and return the number of words sampled per document."""
    docs = read_table(spark, data_dir, "documents")
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULE_ROTATION)
    return curriculum.plan_curriculum(docs, schedules).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return passages.remove_repeated_passages(_read_documents(spark, data_dir))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces, using a 32k vocabulary."""
    model_file = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    vocabulary = wordpiece.read_sentencepiece_vocabulary(model_file)
    return wordpiece.count_tokens(_read_documents(spark, data_dir), vocabulary)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store and list its contents."""
    return store_and_list_tokens(read_table(spark, data_dir, "documents"), output)


def store_and_list_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's start offset, token count and checksum."""
    path = resolve_output_folder(docs.sparkSession, output)
    tokenizer_file = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    token_store.write_token_store(
        docs, path, tokenizer_file, END_OF_DOCUMENT, by_word=True
    )
    stored = token_store.read_token_store(docs.sparkSession, path)
    return stored.select(
        "doc_id", "start", "n_tokens", _crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count its characters."""
    texts = extraction.extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    vectors = topk.quantize(read_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query.vec_id AS query_id,
           (row_number() OVER (PARTITION BY query.vec_id ORDER BY
                list_dot_product(query.vector, other.vector) DESC, other.vec_id))::INT AS rank,
           other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 100 = 0 AND other.vec_id != query.vec_id
    QUALIFY rank <= 10"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _crc32(column: str) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_numpy()
        return pa.array(map(zlib.crc32, np.split(ids, offsets)[1:-1]), pa.int64())

    return checksum(column)
