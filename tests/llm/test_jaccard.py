"""Tests for the Jaccard similarity join against a brute-force all-pairs reference. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm import jaccard
from starmart.llm.jaccard import drop_near_duplicates, link_documents
from starmart.llm.shingles import Segments, ShingleSets, UniversePartition
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    reference_components,
    with_clashing_columns,
)


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(
    texts: dict[int, str | None], width: int = 5, threshold: float = 0.75
) -> list[tuple[int, int, int]]:
    sets = {doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())}
    min_similarity = Fraction(str(threshold))
    edges = [
        (left, right)
        for left, right in combinations(sets, 2)
        if (overlap := len(sets[left] & sets[right]))
        and overlap >= min_similarity * (len(sets[left]) + len(sets[right]) - overlap)
    ]
    return [
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in reference_components(sets, edges).items()
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randrange(2)] = rng.choices(
            ["new", "NEW", "other", "more"], k=rng.randrange(3)
        )
    return words


def make_threshold_pairs(rng: random.Random, width: int, threshold: float) -> list[str]:
    """Generate pairs that just meet or just miss the threshold, isolated so that any missed edge changes the result."""
    texts = []
    for union_size in [*range(2, 70), 127, 128, 129, 171, 256, 257, 340]:
        for overlap in (
            int(threshold * union_size - 1e-9),
            int(threshold * union_size - 1e-9) + 1,
        ):
            words = [f"w{rng.random()}" for _ in range(union_size + width - 1)]
            n_left_only = rng.randint(0, union_size - overlap)
            texts += [
                " ".join(words[: n_left_only + overlap + width - 1]),
                " ".join(words[n_left_only:]),
            ]
    return texts


def make_near_duplicate_groups(rng: random.Random) -> list[str]:
    """Generate edited variants of one text, a chain of sliding windows, and texts that are mostly boilerplate."""
    original = generate_prose(rng, 150)
    chain_words = generate_prose(rng, 400)
    boilerplate = generate_prose(rng, 60)
    variants = [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(120)]
    chain = [chain_words[start : start + 64] for start in range(0, 330, 8)]
    boilerplate_docs = [
        boilerplate + generate_prose(rng, rng.randrange(30)) for _ in range(60)
    ]
    return [" ".join(words) for words in variants + chain + boilerplate_docs]


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [(5, 0.75, 20_000), (2, 0.4, 1 << 20), (1, 0.9, 9_000)],
)
def test_components_match_brute_force(spark, width, threshold, block_bytes):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three",
        *make_threshold_pairs(rng, width, threshold),
        *make_near_duplicate_groups(rng),
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(100)]
    rng.shuffle(texts)
    components = link_documents(documents(spark, texts), width, threshold, block_bytes)
    assert collect_rows(components) == brute_force_clusters(
        dict(enumerate(texts)), width, threshold
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÄ \n", max_size=40), min_size=1, max_size=6), st.integers(1, 5)
)
def test_sizes_and_overlaps_are_exact(texts, width):
    sets = ShingleSets(pa.array(texts), width)
    expected = [shingle_set(text, width) for text in texts]
    assert sets.sizes.tolist() == list(map(len, expected))
    assert sets.overlaps(slice(0, 1), slice(1, None)).tolist() == [
        [len(expected[0] & other) for other in expected[1:]]
    ]


def build_segments(texts: list[str]) -> Segments:
    return Segments(ShingleSets(pa.array(texts), 5), UniversePartition(Fraction(3, 4)))


def test_adding_shingle_changes_at_most_one_signature_and_deletion_restores_it():
    words = generate_prose(random.Random(1), 52)
    n_changed = 0
    for shorter, longer in pairwise(
        build_segments([" ".join(words[:n])]) for n in range(37, 52)
    ):
        changed = set(shorter.whole().signature) - set(longer.whole().signature)
        assert len(changed) <= 1 and changed <= set(longer.one_deleted().signature)
        n_changed += len(changed)
    assert n_changed > 5


def test_finds_near_duplicate_when_all_shingles_fall_in_one_segment(spark):
    rng = random.Random(4)
    texts = [" ".join(generate_prose(rng, 12)) for _ in range(20_000)]
    segments = build_segments(texts)
    in_own_band = segments.placements.band == 3
    skewed_texts = [
        texts[i]
        for i in segments.placements.owner[in_own_band & (segments.spare() < 0)]
    ]
    texts = [
        *skewed_texts,
        *(text.rsplit(" ", 2)[0] for text in skewed_texts),
        *texts[:20],
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert (
        sum(doc_id != component_id for doc_id, _, component_id in expected)
        == len(skewed_texts)
        > 0
    )
    assert collect_rows(link_documents(documents(spark, texts))) == expected


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(2)
    words = generate_prose(rng, 60_000)
    texts = [
        " ".join(variant)
        for variant in (
            words,
            apply_random_edits(rng, words, 500),
            words[:50_000] + generate_prose(rng, 10_000),
        )
    ]
    assert collect_rows(
        link_documents(documents(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)
    original_link_cells = jaccard.link_cells

    def link_cells_spy(members, items, compare, *args, **kwargs):
        def compare_and_count(rows, left, right):
            matches = compare(rows, left, right)
            n_comparisons.add(int(matches.size))
            return matches

        return original_link_cells(members, items, compare_and_count, *args, **kwargs)

    monkeypatch.setattr(jaccard, "link_cells", link_cells_spy)
    text = F.concat(
        F.lit(" ".join(generate_prose(random.Random(3), 60)) + " no"),
        F.col("id") % 4_000,
    )
    docs = spark.range(6_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    components = link_documents(docs, block_bytes=200_000)
    assert collect_rows(components.groupBy("component_id").count()) == [(0, 6_000)]
    assert n_comparisons.value < 5 * 4_000


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(-5, "a b"), (1, "A  b"), (2, "c"), (2, "c"), (3, "d"), (3, "e"), (4, "d")]
    rows += [(None, "c"), (6, None), (7, None)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "component_id",
        "number",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated, "doc_id", "text") == [
        (-5, "a b"),
        (2, "c"),
        (3, "d"),
        (6, None),
        (7, None),
    ]
    assert link_documents(docs.limit(0)).collect() == []
