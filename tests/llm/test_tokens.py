"""Test encoding, cached token counts and sequence packing against the underlying tokenizer libraries."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import tokenizer
from starmart.llm.packing import best_fit, pack, build_sequences
from starmart.llm.token_counts import count_tokens
from starmart.llm.tokenizer import TokenizerFile
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    max_partition_size,
    generate_prose,
    with_clashing_columns,
    make_skewed_docs,
)

WORDS, BYTES, PIECES = map(
    TokenizerFile.read,
    ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>b </s> <s>",
    "a<|ENDOFTEXT|>b </s> <s>",
    "x" * 5_000,
]


def _make_reference_encoder(file: TokenizerFile):
    if file.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_proto=file.content).encode
    model = tokenizers.Tokenizer.from_buffer(file.content)
    return lambda text: model.encode(text, add_special_tokens=False).ids


REFERENCE_ENCODERS = {
    file: _make_reference_encoder(file) for file in (WORDS, BYTES, PIECES)
}
FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "'s", "'", "́", "Σ", "it", "7", "<|endoftext|>"]
) | st.characters(codec="utf-8")


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_word_cache_preserves_token_ids(texts):
    for file in WORDS, BYTES:
        assert file.encoder().encode(pa.array(texts)).to_pylist() == [
            REFERENCE_ENCODERS[file](text) for text in texts
        ]


def test_encodes_words_beyond_cache_capacity(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_WORDS", 10)
    encoder = tokenizer.JsonEncoder(WORDS.content)
    rng = random.Random(1)
    for text in [" ".join(generate_prose(rng, 40)) for _ in range(3)] * 2:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            REFERENCE_ENCODERS[WORDS](text)
        ]


@pytest.mark.parametrize("file", [PIECES, WORDS], ids=["sentencepiece", "tokenizers"])
def test_token_counts_match_reference_encoder(spark, tmp_path, file):
    texts = [*TEXTS, " ".join(generate_prose(random.Random(2), 100_000))]
    counts = count_tokens(documents(spark, texts), file, str(tmp_path))
    assert collect_rows(counts) == [
        (
            i,
            len((text or "").encode()),
            len(REFERENCE_ENCODERS[file](text or "")),
            False,
        )
        for i, text in enumerate(texts)
    ]


def test_only_distinct_cache_misses_are_encoded_and_stored(spark, tmp_path):
    def count_with_cache(texts, file=WORDS) -> tuple[list[bool], int]:
        counts = collect_rows(
            count_tokens(documents(spark, texts), file, str(tmp_path))
        )
        return [was_cached for *_, was_cached in counts], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert count_with_cache(["one two", "one two", "ONE \n two", None, ""]) == (
        [False] * 5,
        2,
    )
    assert count_with_cache(["One Two", "three"]) == ([True, False], 3)
    assert count_with_cache(["three"]) == ([True], 3)
    assert count_with_cache(["three"], PIECES) == ([False], 4)


def test_cache_lookup_tolerates_duplicate_entries(spark, tmp_path):
    docs = documents(spark, ["one two"])
    count_tokens(docs, WORDS, str(tmp_path / "true"))
    # Store a deliberately wrong count to prove that the result is read from the cache.
    fake_cache = spark.read.parquet(str(tmp_path / "true")).selectExpr(
        "tokenizer", "digest", "99L AS n_tokens"
    )
    fake_cache.union(fake_cache).write.partitionBy("tokenizer").parquet(
        str(tmp_path / "forged")
    )
    assert collect_rows(count_tokens(docs, WORDS, str(tmp_path / "forged"))) == [
        (0, 7, 99, True)
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_selects_smallest_sufficient_capacity(case):
    window, lengths = case
    remaining = []
    for length, sequence, offset in zip(
        lengths, *best_fit(lengths, window), strict=True
    ):
        if not any(capacity >= length for capacity in remaining):
            remaining.append(window)
        assert (
            remaining[sequence]
            == min(capacity for capacity in remaining if capacity >= length)
            == window - offset
        )
        remaining[sequence] -= length


def test_documents_round_trip_through_packed_sequences(spark):
    rng, window = random.Random(3), 128
    texts = [
        *TEXTS,
        "a " * 127,
        "a " * 128,
        *(" ".join(generate_prose(rng, rng.randrange(90))) for _ in range(600)),
    ]
    docs = documents(spark, texts)
    packed = pack(docs, WORDS, end_id=1, window=window, pool_bytes=80_000)
    chunks = sorted(packed.collect())
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed, pad_id=7, window=window).collect()
    }

    ids_by_doc = defaultdict(list)
    used_tokens = defaultdict(int)
    for chunk in chunks:
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        assert (
            len(ids) == window
            and chunk.offset in sequences[chunk.sequence_id].boundaries
        )
        assert (
            chunk.start == len(ids_by_doc[chunk.doc_id]) and chunk.start % window == 0
        )
        ids_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        used_tokens[chunk.sequence_id] += chunk.length
    assert list(ids_by_doc.values()) == [
        REFERENCE_ENCODERS[WORDS](text or "") + [1] for text in texts
    ]
    assert all(chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) for chunk in chunks)
    for sequence_id, row in sequences.items():
        assert row.n_tokens == used_tokens[sequence_id] and set(
            np.frombuffer(row.ids, "<u4")[row.n_tokens :]
        ) <= {7}
    assert sum(used_tokens.values()) > 0.97 * window * len(sequences)
    assert (
        sorted(pack(docs.repartition(3), WORDS, 1, window, pool_bytes=80_000).collect())
        == chunks
    )


def test_null_doc_ids_are_spread_across_pools(spark):
    docs = spark.range(100).selectExpr(
        "CAST(NULL AS long) AS doc_id", "string(id) AS text"
    )
    # In a single pool, these documents would all fit in one sequence.
    assert (
        len(
            set(
                collect_rows(
                    pack(docs, WORDS, end_id=1, pool_bytes=1_000), "sequence_id"
                )
            )
        )
        == 7
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (1, "a"), (None, None)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "length",
        "n_tokens",
        "pool",
    )
    assert collect_rows(
        pack(docs, WORDS, end_id=1, window=4),
        "sequence_id",
        "offset",
        "doc_id",
        "length",
    ) == [
        (0, 0, 1, 3),
        (1, 0, 1, 3),
        (2, 0, 1, 2),
        (1, 3, None, 1),
    ]
    counts = count_tokens(docs, WORDS, str(tmp_path))
    assert collect_rows(counts, "doc_id", "n_tokens") == [
        (1, 1),
        (1, 2),
        (1, 2),
        (None, 0),
    ]
    assert pack(docs.limit(0), WORDS, end_id=1).collect() == []
    assert count_tokens(docs.limit(0), PIECES, str(tmp_path)).collect() == []


def test_count_tokens_spreads_duplicate_rows_across_partitions(
    spark, set_conf, tmp_path
):
    set_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    counts = count_tokens(make_skewed_docs(spark, 30_000, "a b"), WORDS, str(tmp_path))
    assert collect_rows(counts.groupBy("n_tokens").count()) == [(2, 30_000)]
    assert max_partition_size(counts) < 10_000
