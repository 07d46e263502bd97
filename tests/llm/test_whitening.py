"""Whitening of small made-up vectors, compared with an eigendecomposition of their covariance."""

import numpy as np
import pytest

from starloom.llm import whitening

SCHEMA = "vec_id long, embedding array<bigint>, n string"


def rows_of(vectors: np.ndarray) -> list:
    return [(i, [int(c) for c in v], "extra") for i, v in enumerate(vectors)]


def expected(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(vectors))
    return values[::-1], (centred @ components / np.sqrt(np.maximum(values, 1e-30)))[:, ::-1]


def test_components_equal_the_eigenvectors_of_the_covariance(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 6)) @ np.diag([900, 300, 90, 30, 9, 3]) + 100_000
    vectors = vectors.astype(np.int64)
    odd = [(900, None, None), (901, [1, None, 3, 4, 5, 6], None), (902, [1, 2], None), (903, [], None)]
    got = whitening.whitened_components(spark.createDataFrame(rows_of(vectors) + odd, SCHEMA).repartition(3), 4).orderBy("vec_id", "component").toPandas()
    values, whitened = expected(vectors)
    assert len(got) == 1200 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-9
    assert np.abs(np.abs(got["whitened"].to_numpy().reshape(-1, 4)) - np.abs(whitened[:, :4])).max() < 1e-8
    assert got["explained"].head(4).tolist() == pytest.approx(list(values[:4] / values.sum()), rel=1e-9)
    exact = [int(d) for d in ((300 * vectors - vectors.sum(0)) ** 2).sum(1)]
    assert got["deviation"].iloc[::4].tolist() == exact


def test_dependent_dimensions_give_no_component(spark):
    base = np.random.default_rng(2).integers(0, 1000, size=(50, 2))
    vectors = np.column_stack((base, base.sum(1), np.full(50, 7)))
    got = whitening.whitened_components(spark.createDataFrame(rows_of(vectors), SCHEMA)).toPandas()
    assert set(got["component"]) == {1, 2} and got["identity_error"].max() < 1e-9


def test_repeated_rows_count_and_vectors_without_spread_give_no_rows(spark):
    twice = spark.createDataFrame(rows_of(np.array([[1, 2], [3, 7]])) * 2, SCHEMA)
    got = whitening.whitened_components(twice).collect()
    assert len(got) == 4 and {r["n"] for r in got} == {4} and {round(abs(r["whitened"]), 9) for r in got} == {1.0}
    same = whitening.whitened_components(spark.createDataFrame(rows_of(np.ones((5, 3))), SCHEMA))
    empty = whitening.whitened_components(spark.createDataFrame([], SCHEMA))
    assert same.count() == empty.count() == 0 and same.columns == twice.transform(whitening.whitened_components).columns


def test_real_numbers(spark):
    vectors = np.random.default_rng(3).normal(size=(80, 3))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(99, [float("nan"), 1.0, 2.0])], "vec_id long, embedding array<double>")
    got = whitening.whitened_components(rows, 3).orderBy("vec_id", "component").toPandas()
    assert np.abs(np.abs(got["whitened"].to_numpy().reshape(-1, 3)) - np.abs(expected(vectors)[1])).max() < 1e-9
