import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from rarescore.errors import SettingsError
from rarescore.llm import encoding
from rarescore.llm.encoding import PLAIN_LETTERS, WordEncoder, encode_whole
from rarescore.llm.queries import store_and_list_tokens
from rarescore.llm.token_store import read_token_store, write_token_store
from rarescore.session import setting
from tests.llm.corpus import make_documents, sort_tuples, edge_case_rows, random_text
from tests.support import collect_sorted_tuples

BOUNDARY_CASES = "Jsé'.,!1 \n\x1c\xa0\u030cΣ"


def tokenizer_file(name="word_bpe_49k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.longMetric("numOutputRows").value()


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(Tokenizer.from_file(tokenizer_file()), {})


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text(PLAIN_LETTERS) | st.text(BOUNDARY_CASES) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    texts = pa.array(texts)
    assert encoder.encode(texts, 1) == encode_whole(encoder.tokenizer, texts, 1)


@pytest.mark.usefixtures("as_if_large")
def test_shards_store_complete_documents_in_id_order(spark, rng, output, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 5000)
    rows = [
        (rng.randrange(-(2**62), 2**62), random_text(rng, 40, "bb").title())
        for _ in range(200)
    ]
    rows += edge_case_rows(rng)
    listing_df = store_and_list_tokens(make_documents(spark, rows), output)

    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_stream = []
    expected = []
    for doc_id, text, *_ in sorted(
        rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, len(token_stream), len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        token_stream += ids
    assert collect_sorted_tuples(listing_df) == sort_tuples(expected)
    shards = [orc.read_table(path) for path in sorted(Path(output).glob("*.orc"))]
    assert len(shards) > 3
    assert (
        pa.concat_tables(shards)["ids"].combine_chunks().flatten().to_pylist()
        == token_stream
    )


def test_whitespace_sensitive_tokenizer_requires_full_text_encoding(spark, output):
    text = " Two  words\n\nand more "
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    docs = make_documents(spark, [(1, text)])
    with pytest.raises(SettingsError, match="word by word"):
        write_token_store(docs, output, tokenizer_path, 50256, by_word=True)
    write_token_store(docs, output, tokenizer_path, 50256)
    ids = read_token_store(spark, output).first().ids
    assert Tokenizer.from_file(tokenizer_path).decode(ids) == text


def test_supports_parallel_stripe_reads_and_predicate_pushdown(spark, output, plan):
    docs = spark.range(20_000).selectExpr(
        "2 * id AS doc_id", "string(hash(id % 500)) AS text"
    )
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        write_token_store(
            docs, output, tokenizer_file(), 1, by_word=True, stripe_bytes=2**16
        )
    (path,) = Path(output).glob("*.orc")
    assert orc.ORCFile(path).nstripes > 3
    with setting(spark, "spark.sql.files.maxPartitionBytes", path.stat().st_size // 3):
        assert (
            spark.read.orc(output).selectExpr("spark_partition_id()").distinct().count()
            >= 3
        )
    assert 0 < rows_scanned(spark.read.orc(output).filter("doc_id = 10500")) <= 1000
    # This odd ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert rows_scanned(spark.read.orc(output).filter("doc_id = 10501")) == 0
    assert "EqualTo(doc_id,10500)" in plan(
        read_token_store(spark, output).filter("doc_id = 10500")
    )


def test_empty_input_returns_empty_listing(spark):
    assert store_and_list_tokens(make_documents(spark, [])).isEmpty()
