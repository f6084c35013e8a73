"""Check lattice hashing and one-bit quantized search against brute-force vector comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import bit_codes, coarse_cells, lattice, queries
from fleetspark.llm.lattice import (
    LatticeSettings,
    minimal_vectors,
    near_duplicate_vectors,
    nearest_lattice_points,
)
from fleetspark.llm.vectors import unit_rows
from tests.llm.corpora import (
    EDGE_CASE_VECTORS,
    brute_force_components,
    make_embeddings_df,
)
from tests.support import get_sample_folder


def generate_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_e8_lattice_point():
    points = np.random.default_rng(1).uniform(-9, 9, (2000, 8))
    roots = minimal_vectors()
    centres = nearest_lattice_points(points)
    assert len(roots) == 240 and ((roots**2).sum(axis=1) == 2).all()
    assert (centres.sum(axis=1) % 2 == 0).all() and (
        centres % 1 == centres[:, :1] % 1
    ).all()
    assert ((points - centres) @ roots.T <= 1).all()


def test_finds_pairs_just_above_threshold_and_none_below(session):
    rng = np.random.default_rng(2)
    vectors = unit_rows(rng.standard_normal((400, 64)))
    neighbours = np.vstack(
        [
            generate_vectors_at_cosine(rng, vectors[:200], 0.9501),
            generate_vectors_at_cosine(rng, vectors[200:], 0.9499),
        ]
    )
    result_df = near_duplicate_vectors(
        make_embeddings_df(
            session, enumerate(np.vstack([vectors, 7 * neighbours]).tolist())
        )
    )
    duplicates = result_df.filter(~F.col("kept")).collect()
    assert len(duplicates) >= 194
    assert all(
        row.component_id == row.vec_id - 400 < 200 and row.n_links == 1
        for row in duplicates
    )


def test_links_are_independent_of_pass_count_even_with_partial_recall(session):
    rng = np.random.default_rng(5)
    vectors = unit_rows(rng.standard_normal((100, 64)))
    vectors_df = make_embeddings_df(
        session,
        enumerate(
            np.vstack(
                [vectors, generate_vectors_at_cosine(rng, vectors, 0.951)]
            ).tolist()
        ),
    )
    single_pass, multi_pass = (
        near_duplicate_vectors(
            vectors_df, LatticeSettings(tables=3, passes=n)
        ).collect()
        for n in (1, 4)
    )
    assert (
        sorted(single_pass) == sorted(multi_pass)
        and 0 < sum(row.n_links for row in single_pass) < 200
    )


def test_large_clusters_chains_and_edge_cases_match_brute_force(session):
    rng = np.random.default_rng(3)
    centre = unit_rows(rng.standard_normal((1, 16)))
    arc = [[np.cos(angle), np.sin(angle)] + [0] * 14 for angle in np.arange(20) * 0.2]
    matrix = np.vstack(
        [
            generate_vectors_at_cosine(rng, centre.repeat(90, axis=0), 0.995),
            arc,
            rng.standard_normal((40, 16)),
        ]
    )
    valid_rows = list(zip(rng.permutation(150).tolist(), matrix.tolist()))
    valid_rows += [
        valid_rows[0],
        (200, valid_rows[-1][1]),
        (None, valid_rows[1][1]),
        (201, [1.0, 2.0]),
        (202, [2e30, 4e30]),
    ]

    def is_similar(i, j):
        a = np.array(valid_rows[i][1])
        b = np.array(valid_rows[j][1])
        return len(a) == len(b) and a @ b >= 0.95 * np.linalg.norm(a) * np.linalg.norm(
            b
        )

    expected = brute_force_components(
        [vec_id for vec_id, _ in valid_rows], is_similar
    ) + [(vec_id, 0, vec_id) for vec_id, _ in EDGE_CASE_VECTORS * 2]
    result_df = near_duplicate_vectors(
        make_embeddings_df(session, valid_rows + EDGE_CASE_VECTORS * 2),
        LatticeSettings(block_vectors=16),
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, row[0] == row[2]) for row in expected
    )


def generate_correlated_vectors(rng, count):
    """Generate unit vectors with a pairwise cosine similarity of about 0.7."""
    return generate_vectors_at_cosine(
        rng, unit_rows(np.ones((count, 64))), np.sqrt(0.7)
    )


def get_candidate_pairs(settings, unit_vectors):
    pairs = set()
    for table_index in range(settings.tables):
        cells, buckets = lattice.LatticeHashTable(
            settings, minimal_vectors(), 64, table_index
        ).cells(unit_vectors), defaultdict(list)
        for i, primary_cell in enumerate(cells[:, 0].tolist()):
            buckets[primary_cell].append(i)
        for i, probed_cells in enumerate(cells.tolist()):
            pairs.update(
                (min(i, j), max(i, j))
                for cell in probed_cells
                for j in buckets.get(cell, ())
            )
    return {(i, j) for i, j in pairs if i != j}


def test_candidate_count_scales_near_linearly_for_correlated_vectors():
    rng, pair_counts = np.random.default_rng(6), []
    for size in (2000, 8000):
        vectors = generate_correlated_vectors(rng, size)
        settings = lattice.tune_lattice_settings(
            LatticeSettings(), vectors[:1000], size
        )
        pairs = get_candidate_pairs(
            settings,
            np.vstack(
                [vectors, generate_vectors_at_cosine(rng, vectors[:300], 0.9501)]
            ),
        )
        assert sum((i, size + i) in pairs for i in range(300)) >= 294
        pair_counts.append(sum(j < size for _, j in pairs))
    assert pair_counts[1] < 6 * pair_counts[0] and pair_counts[1] < 20 * 8000


def test_tuning_keeps_defaults_for_random_vectors_with_one_large_cluster():
    rng = np.random.default_rng(7)
    cluster = generate_vectors_at_cosine(rng, unit_rows(np.ones((300, 64))), 0.975)
    sample = np.vstack([unit_rows(rng.standard_normal((600, 64))), cluster])
    assert (
        lattice.tune_lattice_settings(LatticeSettings(), sample, 100_000)
        == LatticeSettings()
    )
    assert (
        lattice.tune_lattice_settings(LatticeSettings(), sample, 10**10).lattices
        > LatticeSettings().lattices
    )


def test_finds_near_duplicates_among_correlated_vectors(session):
    rng = np.random.default_rng(8)
    vectors = generate_correlated_vectors(rng, 700)
    matrix = np.vstack(
        [vectors, generate_vectors_at_cosine(rng, vectors[:100], 0.9501)]
    )
    assert (
        lattice.tune_lattice_settings(LatticeSettings(), vectors, 700).tables
        > LatticeSettings().tables
    )
    result_df = near_duplicate_vectors(
        make_embeddings_df(session, enumerate(matrix.tolist())),
        LatticeSettings(passes=1),
    )
    duplicates = result_df.filter(~F.col("kept")).collect()
    assert len(duplicates) >= 97 and all(
        row.component_id == row.vec_id - 700 for row in duplicates
    )


def brute_force_neighbours(rows, query_rows, k):
    for query_id, query in query_rows:
        best_scores = defaultdict(lambda: -np.inf)
        for vec_id, vector in rows:
            if vec_id != query_id and len(vector) == len(query):
                best_scores[vec_id] = max(
                    best_scores[vec_id],
                    float(
                        np.float32(query).astype(float)
                        @ np.float32(vector).astype(float)
                    ),
                )
        for rank, vec_id in enumerate(
            sorted(best_scores, key=lambda vec_id: (-best_scores[vec_id], vec_id))[:k],
            1,
        ):
            yield query_id, rank, vec_id, best_scores[vec_id]


def test_recall_on_unnormalized_vectors_in_multi_block_shards(spark):
    rng = np.random.default_rng(4)
    size = 5000 * spark.sparkContext.defaultParallelism
    matrix = (
        (rng.standard_normal((size, 24)) * rng.uniform(0.5, 2, (size, 1)) + 1)
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    results = bit_codes.search(
        bit_codes.build_index(vectors_df), vectors_df.filter("vec_id < 50"), 10
    ).collect()
    scores = matrix[:50] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in results], 1e-12
    )
    nearest = np.argsort(-scores)[:, :10]
    assert (
        len(results) == 500
        and sum(row.vec_id in nearest[row.query_id] for row in results) >= 490
    )


def generate_clustered_vectors(rng, size):
    """Generate unit vectors in clusters of about 100, with a mean cosine similarity of about 0.7."""
    centroids = generate_vectors_at_cosine(
        rng, unit_rows(np.ones((size // 100, 64))), 0.87
    )
    return generate_vectors_at_cosine(
        rng, centroids[rng.integers(len(centroids), size=size)], 0.96
    )


def measure_search_with_small_cells(spark, matrix, monkeypatch):
    """Query an index of 250-row cells with every 20th row and return the recall and cell probe count."""
    probe_dfs = []
    matrix = matrix.astype(np.float32).astype(float)
    monkeypatch.setattr(
        bit_codes,
        "visits",
        lambda *args: probe_dfs.append(coarse_cells.visits(*args)) or probe_dfs[0],
    )
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = bit_codes.build_index(vectors_df, cell_components=250 * matrix.shape[1])
    results = bit_codes.search(index, vectors_df.filter("vec_id % 20 = 0")).collect()
    scores = matrix[::20] @ matrix.T
    np.fill_diagonal(scores[:, ::20], -np.inf)
    nearest = np.argsort(-scores)[:, :20]
    assert len(results) == nearest.size and index.sizes[matrix.shape[1]].sum() == len(
        matrix
    )
    return (
        sum(row.vec_id in nearest[row.query_id // 20] for row in results)
        / nearest.size,
        probe_dfs[0].count(),
    )


def test_probe_count_scales_subquadratically(spark, monkeypatch):
    rng = np.random.default_rng(9)
    recalls, probe_counts = zip(
        *(
            measure_search_with_small_cells(
                spark, generate_clustered_vectors(rng, size), monkeypatch
            )
            for size in (4000, 16000)
        )
    )
    assert min(recalls) >= 0.95 and probe_counts[1] < 6 * probe_counts[0]


def test_search_meets_target_recall_on_unclustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(10)
    matrix = rng.standard_normal((4000, 32)) * rng.uniform(0.5, 2, (4000, 1))
    assert measure_search_with_small_cells(spark, matrix, monkeypatch)[0] >= 0.95


def test_search_returns_k_neighbours_with_many_duplicates_and_tiny_cells(session):
    matrix = np.random.default_rng(11).integers(1, 9, (90, 4)).astype(float)
    matrix[::3] = 9
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_embeddings_df(session, rows)
    index = bit_codes.build_index(vectors_df, cell_components=40)
    assert sorted(
        map(tuple, bit_codes.search(index, vectors_df, 40, 9, recall=1).collect())
    ) == list(brute_force_neighbours(rows, rows, 40))
    assert bit_codes.search(index, vectors_df, 40, recall=0.01).count() == 90 * 40


def test_small_sample_limits_cell_count(session):
    vectors_df = make_embeddings_df(
        session, enumerate(np.random.default_rng(12).standard_normal((600, 4)).tolist())
    )
    assert (
        len(
            coarse_cells.fit_cells(
                vectors_df, cell_components=40, sample_components=500, seed=0
            )[4]
        )
        == 3
    )


def test_search_handles_ties_few_candidates_and_edge_cases(session):
    rows = [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(60)] + [
        (3, [1.0, 2.0, 3.0]),
        (70, [9, 9, 9]),
        (70, [8, 8, 8]),
    ]
    rows += [(80, [1.0] * 16), (81, [-1.0] * 16), (90, [5.0])]
    query_rows = [rows[2], rows[59], rows[-3], rows[-1]]
    index = bit_codes.build_index(
        make_embeddings_df(session, [*rows, *EDGE_CASE_VECTORS, (None, [1.0] * 16)])
    )
    result_df = bit_codes.search(
        index,
        make_embeddings_df(session, [*query_rows, query_rows[0], *EDGE_CASE_VECTORS]),
        5,
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_neighbours(rows, query_rows, 5)
    )


def test_empty_input_returns_no_rows(session):
    empty_df = make_embeddings_df(session, [])
    assert near_duplicate_vectors(empty_df).isEmpty()
    assert bit_codes.search(
        bit_codes.build_index(empty_df), make_embeddings_df(session, [(1, [1.0])])
    ).isEmpty()


def test_nearest_neighbours_query_recall_on_sample_data(spark):
    folder = str(get_sample_folder("sf0.01"))
    rows = (
        queries.read(spark, folder, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        row[:3]
        for row in brute_force_neighbours(
            rows, [row for row in rows if row.vec_id % 20 == 0], 20
        )
    }
    actual = {
        tuple(row)[:3] for row in queries.nearest_neighbours(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )
