"""Turn raw documents into token ids: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rarescore.llm import curriculum, decontamination, language, simhash
from rarescore.llm.queries import SCHEDULE_ROTATION, is_held_out, store_and_list_tokens
from rarescore.session import stage_to_parquet
from rarescore.sources.tables import read_table, repartition_if_needed


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with probability above 0.5."""
    docs = repartition_if_needed(docs, "doc_id")
    return language.filter_identified(
        docs, language.fit_languages(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, sampled according to their source weights."""
    return curriculum.mix_documents(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULE_ROTATION)
    )


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store each row's token ids for lookup by document and return a listing of the output."""
    return store_and_list_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Every stage except the last preserves all input columns, regardless of name. Handling of nulls,
    duplicate rows and empty tables is defined by each stage's operator.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
