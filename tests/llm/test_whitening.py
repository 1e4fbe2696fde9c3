"""Test spectral divide-and-conquer against LAPACK and whitening against an in-memory NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelfit.llm import queries, whitening
from funnelfit.llm.spectral import leading_components, polar_factor
from funnelfit.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    select_valid_vectors,
    whiten,
)
from tests.llm.support import read_table_rows
from tests.support import collect_by_key, simulate_executor_loss

SPECTRA = {
    "spread": np.arange(64.0),
    "graded": 0.5 ** np.arange(64.0),
    "clustered": 1 + 1e-10 * np.arange(64.0),
    "tied": np.arange(64) // 16,
    "low rank": np.arange(64) > 60,
    "equal": np.ones(64),
    "zero": np.zeros(64),
    "three": np.arange(3.0),
}


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def test_polar_factor_matches_svd():
    u, _, vt = np.linalg.svd(np.random.default_rng(0).standard_normal((30, 30)))
    matrix = u * np.logspace(0, -6, 30) @ vt
    assert polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-9)


@pytest.mark.parametrize("rotated", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_components_are_eigenvectors_to_double_precision(name, rotated):
    spectrum = SPECTRA[name].astype(float)
    size = len(SPECTRA[name])
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))
    matrix = basis * spectrum @ basis.T if rotated else np.diag(spectrum)
    for n_components in (16, 64):
        eigenvalues, eigenvectors = leading_components(matrix, n_components)
        tolerance = {"abs": 1e-12 * spectrum.max(), "rel": 0}
        assert eigenvalues == pytest.approx(
            np.sort(spectrum)[::-1][:n_components], **tolerance
        )
        assert eigenvectors @ matrix == pytest.approx(
            eigenvalues[:, None] * eigenvectors, **tolerance
        )
        assert eigenvectors @ eigenvectors.T == pytest.approx(
            np.eye(len(eigenvalues)), abs=1e-13
        )


def assert_report_matches_numpy(report_df, rows):
    valid_vectors = {
        row["vec_id"]: tuple(math.floor(64 * x) + 10**6 for x in row["embedding"])
        for row in rows
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    distinct_vectors = np.array(list(set(valid_vectors.values())))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = (n * distinct_vectors - sums) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    scaled_deviations = n * np.array(list(valid_vectors.values())) - sums
    report = collect_by_key(report_df, "vec_id", "component")
    components = range(1, min(16, len(eigenvalues)) + 1)
    assert len(report) == len(valid_vectors) * len(components)
    for component in components:
        actual = [report[vec_id, component] for vec_id in valid_vectors]
        expected = (
            scaled_deviations
            / n
            @ eigenvectors[:, -component]
            / math.sqrt(eigenvalues[-component])
        )
        whitened = np.array([row.whitened for row in actual])
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-9
        )
        assert [row.deviation for row in actual] == (scaled_deviations**2).sum(
            axis=1
        ).tolist()
        [(count, explained_ratio, error)] = {
            (row.n, row.explained, row.identity_error) for row in actual
        }
        assert (count, explained_ratio) == (
            n,
            pytest.approx(eigenvalues[-component] / eigenvalues.sum()),
        )
        assert 0 <= error < 1e-10


def test_report_matches_numpy(spark, data_dir):
    report_df = queries.whitened_embeddings(spark, data_dir)
    assert_report_matches_numpy(report_df, read_table_rows(data_dir, "embeddings"))


def test_report_drops_invalid_vectors_and_deduplicates_before_fitting(spark, tmp_path):
    vectors = np.random.default_rng(2).standard_normal((40, 3)).tolist()
    vectors += [vectors[0]] * 60 + [[0.001, 0, 0], [0.002, -0.0, 0]]
    vectors += [None, [1, None, 2], [math.nan, 0, 0], [0, 0, -math.inf, 0, 0]]
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    report_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert_report_matches_numpy(report_df, table.to_pylist())
    pq.write_table(table[:0], tmp_path / "embeddings.parquet")
    empty_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert empty_df.collect() == [] and empty_df.dtypes == report_df.dtypes


def test_handles_short_vectors_null_ids_tied_eigenvalues_and_constant_dimensions(spark):
    unit_square_rows = [
        (1, [1.0, 1.0, 0.0]),
        (2, [1.0]),
        (None, [-0.0, 1.0]),
        (4, []),
        (2, [1.0, 0.0]),
    ]
    colliding_columns = dict.fromkeys(
        ["vector", "whitened", "col", "pos", "c", "a.b"], F.lit("x")
    )
    result_df = whiten(
        make_embeddings_df(spark, unit_square_rows).withColumns(colliding_columns)
    )
    rows = result_df.collect()
    assert [row.vec_id for row in rows] == [1, 2, None, 4, 2] and rows[1] == rows[4]
    corners = np.array([row.whitened for row in rows[:4]])
    assert corners.T @ corners / 4 == pytest.approx(np.eye(2))
    simulate_executor_loss(spark)
    assert result_df.collect() == rows


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [3.0, 4.0])] * 2])
def test_zero_variance_yields_no_components(spark, rows):
    expected = [(1, []) for _, vector in rows if vector is not None]
    assert whiten(make_embeddings_df(spark, rows)).collect() == expected


def test_deviation_is_exact_or_null_on_overflow(spark):
    for large_value, expected in [(3_000_000_001.0, 3_000_000_001**2), (1e300, None)]:
        vectors_df = select_valid_vectors(
            make_embeddings_df(spark, [(1, [0.0]), (2, [large_value])]),
            QuantizationGrid(1),
        )
        rows = fit_whitening(vectors_df).apply(vectors_df).collect()
        assert [row[1:] for row in rows] == [
            ([pytest.approx(x)], expected) for x in (-1, 1)
        ]


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="4097 entries"):
        whiten(make_embeddings_df(spark, [(1, [0.0] * (whitening.MAX_DIMENSIONS + 1))]))
