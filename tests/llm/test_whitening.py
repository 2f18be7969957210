"""Tests for whitening and its rank-one updates, checked against dense eigendecompositions."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdside.llm import queries, whitening
from crowdside.llm.spectra import combined, empty_spectrum, with_rows
from crowdside.llm.whitening import fit_whitening, identity_error, whiten
from tests.support import create_df, load, collect_rows, collect_sorted_values

SCHEMA = "vec_id long, embedding array<double>"

RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "round": RNG.normal(size=(200, 12)),
    "far from the origin": RNG.normal(size=(200, 12)) + 1e5,
    "scales over nine orders": RNG.normal(size=(200, 10)) * 10.0 ** np.arange(10),
    "flat": RNG.normal(size=(200, 3)) @ RNG.normal(size=(3, 12)),
    "tied variances": np.concatenate([np.eye(8), -np.eye(8)] * 3),
    "nearly tied": np.concatenate([np.eye(8), -np.eye(8)])
    + 1e-14 * RNG.normal(size=(16, 8)),
    "mostly copies": np.concatenate([np.ones((90, 6)), RNG.normal(size=(5, 6))]),
    "one dimension": RNG.normal(size=(20, 1)),
}


def embeddings(spark, vectors):
    return create_df(spark, SCHEMA, enumerate(vectors))


def dense_whitening(matrix, n_components):
    centred = matrix - matrix.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    top_k = slice(-1, -n_components - 1, -1)
    return (
        centred @ eigenvectors[:, top_k] / np.sqrt(eigenvalues[top_k]),
        eigenvalues[top_k] / eigenvalues.sum(),
    )


def assert_equal_up_to_signs(actual, expected):
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("block_rows", [1, 7, 100])
@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_incremental_updates_decompose_the_scatter_matrix(name, block_rows):
    def compute_spectrum(rows):
        blocks = np.split(rows, range(block_rows, len(rows), block_rows))
        return reduce(with_rows, blocks, empty_spectrum(rows.shape[1]))

    points = POINT_CLOUDS[name]
    size, mean, eigenvalues, eigenvectors = reduce(
        combined, map(compute_spectrum, np.array_split(points, 3))
    )
    scatter = (points - points.mean(axis=0)).T @ (points - points.mean(axis=0))
    assert size == len(points) and mean == pytest.approx(points.mean(axis=0))
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(len(mean)), abs=1e-13)
    assert eigenvectors * eigenvalues @ eigenvectors.T == pytest.approx(
        scatter, abs=1e-10 * scatter.max()
    )


def test_whitening_with_multilevel_merge_matches_dense_reference(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    matrix = RNG.normal(size=(300, 24)) @ RNG.normal(size=(24, 24)) + 1e5
    df = embeddings(spark, matrix.tolist()).repartition(7)
    model = fit_whitening(df, 4, block_bytes=1)
    whitened_df = whiten(df, model)
    expected, explained_ratio = dense_whitening(matrix, 4)
    actual = np.array(
        [
            vector
            for _, vector in collect_sorted_values(whitened_df, "vec_id", "whitened")
        ]
    )
    assert_equal_up_to_signs(actual, expected)
    assert model.explained == pytest.approx(explained_ratio, rel=1e-10)
    assert (
        identity_error(whitened_df, 4)
        < 1e-12
        < identity_error(whitened_df.where("vec_id < 9"), 4)
    )


def test_invalid_vectors_are_excluded_from_fit_and_extra_columns_pass_through(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        *([bad_value, 1.0] for bad_value in (None, np.nan, np.inf, 1e200)),
    ]
    valid_rows = [(1, [0.0, 5.0]), (1, [0.0, 5.0]), (None, [4.0, 5.0]), (2, [4.0, 5.0])]
    extra_columns = {
        name: F.lit("extra") for name in ("Whitened", "vector", "part", "length", "a.b")
    }
    df = create_df(
        spark, SCHEMA, valid_rows + [(3, vector) for vector in invalid_vectors]
    ).withColumns(extra_columns)
    model = fit_whitening(df, 8)
    result = whiten(df, model)
    assert (model.size, model.variances.tolist()) == (4, [pytest.approx(4)])
    assert collect_sorted_values(result, "vec_id", "whitened") == [
        (None, [pytest.approx(1)]),
        *[(1, [pytest.approx(-1)])] * 2,
        (2, [pytest.approx(1)]),
        *[(3, None)] * len(invalid_vectors),
    ]
    assert set(collect_sorted_values(result, "vector", "part", "length", "a.b")) == {
        ("extra",) * 4
    }


def test_whitening_handles_tied_variances(spark):
    df = embeddings(spark, POINT_CLOUDS["tied variances"].tolist())
    assert identity_error(whiten(df, fit_whitening(df, 3)), 3) < 1e-12


@pytest.mark.parametrize("copies", [0, 1, 9])
def test_zero_variance_input_yields_no_components(spark, tmp_path, copies):
    df = embeddings(spark, [[0.1, 0.7]] * copies)
    assert (
        collect_sorted_values(whiten(df, fit_whitening(df, 8)), "whitened")
        == [[]] * copies
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []


def test_query_matches_dense_reference(spark, supplied):
    input_rows = sorted(load(supplied, "embeddings"), key=lambda row: row["vec_id"])
    quantized = (
        np.floor(1024 * np.array([row["embedding"] for row in input_rows])).astype(int)
        + 100_000
    )
    expected, explained_ratio = dense_whitening(quantized.astype(float), 8)
    result_rows = collect_rows(
        queries.embedding_whitening(spark, supplied).orderBy("vec_id", "component")
    )

    def to_matrix(column):
        return np.array([row[column] for row in result_rows]).reshape(
            len(input_rows), 8
        )

    assert_equal_up_to_signs(to_matrix("whitened"), expected)
    assert (to_matrix("component") == range(1, 9)).all() and (
        to_matrix("n") == len(input_rows)
    ).all()
    assert (
        to_matrix("deviation").T
        == ((len(input_rows) * quantized - quantized.sum(axis=0)) ** 2).sum(1)
    ).all()
    assert to_matrix("explained")[0] == pytest.approx(explained_ratio, rel=1e-10)
    assert to_matrix("identity_error").max() < 1e-12
