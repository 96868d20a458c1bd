"""Tests for text and embedding near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import combinations
from random import Random

import numpy as np
import pytest

from martwright.llm.embedding_dedup import (
    SearchSettings,
    ShardIndex,
    find_near_duplicate_vectors,
)
from martwright.llm.hnsw import build_graph
from martwright.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    similarity_classes,
)
from martwright.llm.queries import embedding_duplicates, jaccard_classes
from martwright.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_rows,
    words_of,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def compute_reference_components(
    ids: list, is_linked: Callable[[int, int], bool]
) -> Counter:
    """Return a multiset of (ID, degree, minimum ID in the connected component), one entry per row."""
    degrees = Counter()
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if None not in (ids[left], ids[right]) and is_linked(left, right):
            degrees.update((left, right))
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return Counter(
        (ids[row], degrees[row], min(ids[member] for member in components[row]))
        for row in range(len(ids))
    )


def compute_expected_text_clusters(rows: list[tuple]) -> Counter:
    tokenized = [words_of(text) for _, text in rows]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]

    def is_linked(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return bool(tokenized[left]) and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    return compute_reference_components([doc_id for doc_id, _ in rows], is_linked)


@pytest.fixture(scope="module")
def text_rows() -> list[tuple]:
    rng = Random(0)
    base_words = generate_text(150, 1).split()
    chain_words = [f"w{i}" for i in range(400)]
    edited_texts = [
        " ".join(word if rng.random() > 0.012 else f"edit{n}" for word in base_words)
        for n in range(120)
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)
    ]
    threshold_texts = [" ".join(f"t{i}" for i in range(size)) for size in (104, 84, 67)]
    texts = [
        *edited_texts,
        *sliding_windows,
        *threshold_texts,
        *["a copy"] * 60,
        "a  copy\n",
        EDGE_CASE_TEXTS[-1] + " more",
        "",
        "",
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts, 100)]


@pytest.mark.parametrize(
    "settings", [JaccardSettings(), JaccardSettings(block_texts=16, block_words=5000)]
)
def test_text_clusters_match_brute_force_with_and_without_tiling(
    spark, text_rows, settings
):
    actual = similarity_classes(make_documents_df(spark, text_rows), settings).collect()
    assert Counter(
        (row.doc_id, row.n_links, row.class_id) for row in actual
    ) == compute_expected_text_clusters(text_rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_text_query_on_sample_documents(spark):
    actual = collect_sorted_tuples(
        jaccard_classes(spark, get_sample_data_dir("sf0.001")),
        "doc_id",
        "n_links",
        "class_id",
    )
    assert Counter(actual) == compute_expected_text_clusters(load_sample_rows())


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (2, text),
        (7, other_text),
        (8, None),
        (None, text),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (7,),
        (8,),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_reaches_target_recall(threshold):
    settings = JaccardSettings(threshold=threshold)
    num_bands, rows_per_band = settings.banding()
    assert 1 - (1 - threshold**rows_per_band) ** num_bands >= settings.target_recall
    assert num_bands * rows_per_band <= settings.max_hashes


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("shard_size", [4096, 90])
def test_vector_clusters_match_brute_force_across_shard_sizes(spark, shard_size):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((300, 24)))
    near_duplicates = base_vectors[:60] + 0.04 * rng.standard_normal((60, 24))
    cluster = base_vectors[0] + 0.028 * rng.standard_normal((150, 24))
    vectors = (
        np.vstack([base_vectors, near_duplicates, cluster, [base_vectors[6]] * 100])
        .astype(np.float32)
        .tolist()
    )
    rows = [(i, vector, int(i % 3 == 0)) for i, vector in enumerate(vectors)]
    rows += [
        rows[1],
        (700, [3.0], 0),
        (701, [1e-30], 0),
        (702, [-3.0], 0),
        (703, vectors[0], 9),
    ]
    num_valid = len(rows)
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(800 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(900, vectors[0], None), (901, vectors[0], None), (None, vectors[0], 1)]
    unit_vectors = [l2_normalize(np.array(vector)) for _, vector, _ in rows[:num_valid]]

    def is_linked(left: int, right: int) -> bool:
        is_comparable = right < num_valid and (
            rows[left][2],
            len(unit_vectors[left]),
        ) == (rows[right][2], len(unit_vectors[right]))
        return is_comparable and unit_vectors[left] @ unit_vectors[right] >= 0.98

    embeddings_df = create_local_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS digest", "4 AS kept"
    )
    actual = find_near_duplicate_vectors(
        embeddings_df, SearchSettings(shard_size=shard_size)
    ).collect()
    expected = compute_reference_components([row[0] for row in rows], is_linked)
    assert (
        Counter((row.vec_id, row.n_links, row.component_id) for row in actual)
        == expected
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_audit_increases_beam_width_until_target_recall_is_met():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((2000, 64)))
    shard = ShardIndex(
        vectors,
        build_graph(vectors.astype(np.float32), 12, 48).layers,
        SearchSettings(first_beam=1),
    )
    queries = l2_normalize(vectors[1000:] + 0.015 * rng.standard_normal((1000, 64)))
    assert shard.matches(queries, beam=1).sum() < 900
    assert 1 < shard.passing_beam(queries) < len(vectors) / 8
    assert np.trace(shard.audited_matches(queries), offset=1000) >= 980


def test_handles_empty_input_and_vector_query_preserves_ids(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
    embeddings_df = spark.read.parquet(
        f"{get_sample_data_dir('sf0.001')}/embeddings.parquet"
    )
    assert collect_sorted_tuples(
        embedding_duplicates(spark, get_sample_data_dir("sf0.001")), "vec_id"
    ) == collect_sorted_tuples(embeddings_df, "vec_id")
