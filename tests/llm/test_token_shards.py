"""Token shards round-trip the tokenizer output, and queries match those on a plain list."""

import gc
import os
import random
import tracemalloc
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderflow.llm.blocks import Blocks
from orderflow.llm.corpus import map_texts, slices, select_id_and_text
from orderflow.llm.encoding import Encoder, WordEncoder
from orderflow.llm.queries import TOKENIZER_FILE, tokenized_documents
from orderflow.llm.token_shards import write_token_shards
from orderflow.llm.wavelet import WaveletMatrix
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words, table
from tests.support import settings, values


def tokenizer_path(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "limit"), [(0, 5), (1, 1), (512, 2), (1500, 7), (3000, 2**17)]
)
def test_wavelet_matrix_queries_match_source_array(length, limit):
    items = np.random.default_rng(length).integers(limit, size=length, dtype=np.uint32)
    matrix = WaveletMatrix.build(items)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == items.tolist()
    )
    start, end = length // 3, length - length // 4
    for value in {-1, 0, 2**20, *items[:20].tolist()}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(items == value).tolist()
        )
        assert matrix.count(value, start, end) == items[start:end].tolist().count(value)


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        (TOKENIZER_FILE, WordEncoder),
        (TOKENIZER_FILE, partial(WordEncoder, slots=64, max_ids=5000)),
        ("byte_bpe_50k.json", Encoder),
    ],
)
def test_encoder_matches_reference_tokenizer(name, kind):
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\u00a0\u0301'sdΣİé1.😀\x00",
        "<|endoftext|>",
        "it",
        "'re",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = kind(tokenizer_path(name).read_text("utf-8"))
    for batch in (texts[:100], texts, [""], ["a \x01 separator\x01 inside"], texts):
        ids, offsets = encoder.encode(pa.array(["sliced off", *batch])[1:])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(batch, name)


def test_word_cache_peak_memory_is_under_100_mib():
    tokenizer_json = tokenizer_path().read_text("utf-8")
    tracemalloc.start()
    try:
        WordEncoder(tokenizer_json).encode(pa.array(generate_random_words(0, 100)))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 100 * 2**20


@pytest.mark.parametrize(
    "wide", ["7" * 70_000, "<extra19999>"], ids=["many_ids", "large_id"]
)
def test_word_cache_handles_token_counts_and_ids_beyond_16_bits(wide):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    tokenizer.add_special_tokens([f"<extra{n}>" for n in range(20_000)])
    encoder = WordEncoder(tokenizer.to_str())
    for text in ("known words", f"known {wide} words", f"{wide} known"):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert max(len(ids), ids.max()) > 2**16


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(tokenizer_path("byte_bpe_50k.json").read_text("utf-8"))


@pytest.mark.usefixtures("cluster_like")
def test_shards_store_documents_sorted_by_id(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_random_words(n, n)) + " the" for n in range(60)
    ]
    rows = [*enumerate(texts, -3), (99, "twice"), (99, "twice"), (None, "the last")]
    docs_df = table(spark, random.Random(0).sample(rows, len(rows)))
    shards = write_token_shards(
        docs_df, str(tmp_path), str(tokenizer_path()), 2, True, shard_tokens=900
    )

    encoded = [
        ids + [2] for ids in encode_with_reference_tokenizer(text for _, text in rows)
    ]
    stream = [
        (token, row[0], offset)
        for row, ids in zip(rows, encoded)
        for offset, token in enumerate(ids)
    ]
    starts = [position for position, (_, _, offset) in enumerate(stream) if offset == 0]
    assert values(shards.documents(), "start", "doc_id", "ids") == [
        (start, row[0], np.array(ids, "<u4").tobytes())
        for start, row, ids in zip(starts, rows, encoded)
    ]
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) == shards.index.count() > 5

    ((query_token,),) = encode_with_reference_tokenizer(["the"])
    occurrences = [
        (position, *location)
        for position, (token, *location) in enumerate(stream)
        if token == query_token
    ]
    assert (
        values(shards.occurrences(query_token)) == occurrences
        and shards.count(query_token) == len(occurrences) > 60
    )
    tail_start = len(stream) - 2000
    assert (
        values(shards.tokens(tail_start, 2**40))
        == list(enumerate(t for t, *_ in stream))[tail_start:]
    )


def test_partition_is_encoded_in_small_batches(spark, tmp_path, monkeypatch):
    def checked_slices(batch):
        if batch.nbytes > 2**22:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return slices(batch)

    monkeypatch.setattr("orderflow.llm.token_shards.slices", checked_slices)
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat('information ', 1000) AS text"
    )
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {"spark.sql.shuffle.partitions": "1", max_bytes_key: "48m"}):
        shards = write_token_shards(
            docs_df, str(tmp_path), str(tokenizer_path()), 2, True
        )
        assert spark.conf.get(max_bytes_key) == "48m"
    assert values(shards.index, "n_tokens") == [1000 * 1001]


@pytest.mark.parametrize("in_blocks", [False, True])
def test_encoder_is_released_before_next_operator(spark, tmp_path, in_blocks):
    def count_live_encoders(_):
        return {"n": [sum(type(obj) is WordEncoder for obj in gc.get_objects())]}

    texts_df = select_id_and_text(
        table(spark, list(enumerate(generate_random_words(0, 200))))
    ).repartition(32)
    write_token_shards(texts_df, str(tmp_path), str(tokenizer_path()), 2, True)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        map_batches = (
            Blocks.deal(texts_df).map if in_blocks else partial(map_texts, texts_df)
        )
        assert set(values(map_batches(count_live_encoders, "n long"), "n")) == {0}


def test_empty_corpus_yields_no_tokens(spark, tmp_path):
    shards = write_token_shards(
        table(spark, []), str(tmp_path), str(tokenizer_path()), 2
    )
    assert shards.documents().collect() == shards.tokens(0, 9).collect() == []
    assert shards.count(2) == 0


def test_report_includes_checksum_for_each_document(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for doc_id, ids in zip(
        docs["doc_id"].to_pylist(),
        encode_with_reference_tokenizer(docs["text"].to_pylist()),
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert values(tokenized_documents(spark, sample_dir)) == expected
