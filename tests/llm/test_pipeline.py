from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from rarescore.session import stage_to_parquet
from tests.llm.corpus import SYLLABLES, make_documents, edge_case_rows, random_text


@pytest.fixture
def question(rng, tmp_path):
    text = random_text(rng, 30)
    pd.DataFrame({"item_id": [1], "text": [text]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return text


def test_each_stage_transforms_rows_and_preserves_columns(
    spark, rng, tmp_path, question
):
    languages = list(SYLLABLES) * 20
    rows = [
        (n, random_text(rng, 200, lang), lang, f"site{n % 2}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (100, rows[0][1].upper(), "aa"),
        (101, f"{random_text(rng, 99)} {question}", "aa"),
    ]
    docs_df = make_documents(
        spark, rows + [row for row in edge_case_rows(rng) if row[0] != 9008]
    )
    columns = docs_df.columns
    id_counts_by_stage = [Counter(row.doc_id for row in docs_df.collect())]
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage_to_parquet(run_stage(spark, docs_df, str(tmp_path)))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    raw, identified, deduplicated, decontaminated, mixed, stored = id_counts_by_stage
    assert raw - identified == Counter([9000, 9001, 9002, 9003, None])
    assert identified - deduplicated == Counter([100, 9006])
    assert deduplicated - decontaminated == Counter([101])
    assert (
        mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert stored == mixed
    offsets_pdf = docs_df.toPandas().sort_values("start")
    assert list(offsets_pdf.start) == list(
        offsets_pdf.n_tokens.cumsum() - offsets_pdf.n_tokens
    )


@pytest.mark.usefixtures("question")
def test_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
