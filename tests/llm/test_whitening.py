"""Spectrum slicing and whitening agree with a full eigendecomposition."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from inboxframe.llm import whitening
from inboxframe.llm.queries import whitened_embeddings
from inboxframe.llm.spectrum import Inertia, leading_eigenpairs
from tests.llm.odd_corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"
SPECTRA = {
    "spread": np.linspace(5, 1, 30),
    "graded": 10.0 ** -np.arange(9),
    "tied": [4, 4, 4, 2, 2, 1, 1, 1, 1, 1, 1],
    "nearly tied": 1 + 1e-13 * np.arange(12, 0, -1),
    "tight": 1 + 1e-7 * np.arange(12, 0, -1),
    "flat": np.ones(10),
    "deficient": [3, 2, 1, 0, 0, 0],
    "single": [7],
}


def make_matrix_with_spectrum(eigenvalues, seed):
    size = len(eigenvalues)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size))).Q
    matrix = basis @ np.diag(eigenvalues) @ basis.T if seed else np.diag(eigenvalues)
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_orthonormal_and_sorted(name):
    expected = [value for value in SPECTRA[name] if value][:8]
    for seed in range(25):
        matrix = make_matrix_with_spectrum(SPECTRA[name], seed)
        values, vectors = leading_eigenpairs(matrix, 8)
        assert values == pytest.approx(expected, abs=1e-12)
        assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
        assert vectors @ matrix == pytest.approx(values[:, None] * vectors, abs=1e-12)


def test_inertia_counts_eigenvalues_above_shift_even_with_zero_pivot():
    matrix = make_matrix_with_spectrum(np.linspace(-3, 3, 12), seed=1)
    for shift in [*np.linspace(-4, 4, 30), matrix[0, 0]]:
        assert (
            Inertia(matrix).above(shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
        )


def test_report_matches_full_eigendecomposition(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/embeddings.parquet").sort_by("vec_id")
    x = np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ vectors / np.sqrt(values))[:, :-9:-1]
    report = whitened_embeddings(spark, f"{data_root}/sf0.01").toPandas()
    report = report.pivot(index="vec_id", columns="component")
    actual = report["whitened"].to_numpy()
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-10
    )
    assert report["explained"].to_numpy()[0] == pytest.approx(
        values[:-9:-1] / values.sum()
    )
    assert list(report["deviation"][1]) == list(
        ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert (report["n"] == len(x)).all(axis=None)
    assert (report["identity_error"] < 1e-12).all(axis=None)


def test_invalid_embeddings_yield_null_and_are_excluded_from_fit(spark):
    valid_rows = [
        (None, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [0.0, 3.0]),
        (2, [0.0, -3.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    df = spark.createDataFrame(
        [*valid_rows, *((9, vector) for vector in invalid_vectors)], SCHEMA
    )
    df = with_conflicting_columns(df).withColumns(
        {"vector": lit(1), "whitened": lit(2)}
    )
    model = whitening.fit_whitening(df, components=8)
    assert model.variances == pytest.approx([4.5, 0.5])
    result = whitening.whiten(df, model).collect()
    assert [row[2:-1] for row in result] == [row[2:-1] for row in df.collect()]
    assert [row.whitened for row in result[8:]] == [None] * len(invalid_vectors)
    expected = np.sqrt(2) * np.array([[0, 1], [0, -1], [1, 0], [-1, 0]] * 2)
    assert np.array([row.whitened for row in result[:8]]) == pytest.approx(expected)


@pytest.mark.parametrize("vectors", [[], [None, [1e30, 1.0]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_squared_deviation_is_exact_beyond_int64_range(spark):
    count = 10**12 + 1
    moments = whitening.Moments(count, np.array([5, -7]), np.eye(2))
    deviation = whitening.squared_deviation(lit([100_001, 3]), moments)
    expected = (count * 100_001 - 5) ** 2 + (count * 3 + 7) ** 2
    assert int(spark.range(1).select(deviation).first()[0]) == expected
