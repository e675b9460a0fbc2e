"""Tests for the jobs and pipeline on the sample tables, against brute-force references from the other test modules."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from starmart.llm import jobs
from starmart.llm.workers import prepare_workers
from starmart.sources.folders import Folder
from starmart.sources.scratch import get_shared_folder
from tests.helpers import collect_rows
from tests.llm import test_jaccard, test_mixing, test_pii, test_quality, test_range_join
from tests.llm.test_tokens import REFERENCE_ENCODERS, PIECES, WORDS


@pytest.fixture(scope="module")
def texts(spark, sample_book) -> dict[int, str]:
    return collect_texts(jobs.read_table(spark, sample_book))


def collect_texts(docs) -> dict[int, str]:
    return dict(collect_rows(docs, "doc_id", "text"))


def summary(spans: list[tuple[int, int, str]], kinds: list[str]) -> tuple:
    spans = sorted(
        (span for span in spans if span[2] in kinds),
        key=lambda span: (span[0], kinds.index(span[2])),
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in kinds),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def assert_packed(chunks_df, texts: dict[int, str]) -> None:
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*REFERENCE_ENCODERS[WORDS](text), 1], "<u4")
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
            for start, chunk in chunks.items()
        ]
    assert (
        collect_rows(chunks_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        == expected
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length


def test_pii_report(spark, sample_book, texts):
    report = collect_rows(jobs.pii_report(spark, sample_book))
    kinds = ["email", "ip", "card", "phone"]
    expected = [
        (doc_id, *summary(test_pii.find_strict_spans(text), kinds))
        for doc_id, text in texts.items()
    ]
    assert [row[:6] for row in report] == expected
    spans = [
        (texts[row[0]], span.split(":"))
        for row in report
        for span in row[6].split(",")
        if span
    ]
    assert len(spans) > sum(sum(row[1:5]) for row in report)
    assert all(
        any(map(str.isdigit, text[int(start) : int(end)]))
        for text, (_, start, end) in spans
    )


def test_quality_report(spark, sample_book, texts):
    report = jobs.quality_report(spark, sample_book)
    for doc_id, *measures, base_failed, kept, _ in report.collect():
        assert tuple(measures) == test_quality.reference_measures(texts[doc_id])
        assert base_failed == (
            measures[0] < 50 or 2 * measures[4] > measures[0]
        ) and not (base_failed and kept)


def test_quality_rules_match_labels(spark, larger_book):
    base_passed = jobs.quality_report(spark, larger_book).where("NOT base_failed")
    labelled = base_passed.join(jobs.read_table(spark, larger_book, "labels"), "doc_id")
    assert collect_rows(labelled.select("quality", "kept").distinct()) == [
        (0, False),
        (1, True),
    ]


def test_mixing_schedule(spark, sample_book, texts):
    schedule = jobs.mixing_schedule(spark, sample_book)
    assert collect_rows(schedule, "doc_id") == [(doc_id,) for doc_id in texts]
    assert collect_rows(schedule.where("selected"), "slot") == [
        (slot,) for slot in range(round(0.8 * len(texts)))
    ]


def test_packing_layout(spark, sample_book, texts):
    assert_packed(jobs.packing_layout(spark, sample_book), texts)


def test_shard_manifest(spark, sample_book, texts):
    manifest = jobs.shard_manifest(spark, sample_book)
    assert collect_rows(manifest, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert collect_rows(manifest, "slot", "shard") == [
        divmod(i, 8) for i in range(len(texts))
    ]


def test_near_duplicate_documents(spark, larger_book):
    expected = test_jaccard.brute_force_clusters(
        collect_texts(jobs.read_table(spark, larger_book))
    )
    assert collect_rows(jobs.near_duplicate_documents(spark, larger_book)) == expected


def test_near_duplicate_embeddings(spark, larger_book):
    rows = list(map(tuple, jobs.read_table(spark, larger_book, "embeddings").collect()))
    assert collect_rows(
        jobs.near_duplicate_embeddings(spark, larger_book)
    ) == test_range_join.every_pair(rows, 0.98)


def test_token_report(spark, sample_book, texts):
    counts = {
        doc_id: len(REFERENCE_ENCODERS[PIECES](text)) for doc_id, text in texts.items()
    }
    assert collect_rows(jobs.token_report(spark, sample_book)) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]


@pytest.mark.parametrize(
    ("sizes", "levelled"),
    [
        ({"only": 50}, {}),
        ({"hot": 55, "a": 20, "b": 10, "c": 10, "d": 1, None: 4}, {"hot": 20}),
    ],
)
def test_mix_downsamples_only_sources_above_target(spark, sizes, levelled):
    mixed = corpus_pipeline.mix_sources(
        spark, test_mixing.make_corpus(spark, sizes), ""
    )
    assert Counter(row.source for row in mixed.collect()) == sizes | levelled


def test_pipeline_returns_no_rows_without_valid_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(None,) * 5, (1, "", "en", "web", 0)], schema).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_cleans_up_intermediate_files(spark, sample_book):
    prepare_workers(spark)
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = set(shared_folder.names())
    chunks_df = corpus_pipeline.run(spark, sample_book)
    (output_name,) = set(shared_folder.names()) ^ names_before
    assert (
        all(output_name in file for file in chunks_df.inputFiles())
        and chunks_df.count() > 0
    )
