"""Whitened vectors against numpy's eigenvectors of the covariance, on vectors made up for each test."""

import numpy as np
import pytest

from riskloom.llm.whitening import fit_whitening, identity_error, usable, whitened


def frame(spark, vectors, kind="double"):
    return spark.createDataFrame([(at, vector) for at, vector in enumerate(vectors)], f"vec_id long, embedding array<{kind}>").repartition(4)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_components_equal_those_of_the_covariance(spark, kind):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * [1000, 100, 10, 10, 10, 10] + 1e6
    rows = np.repeat(np.floor(mixed), [1] * 399 + [200], axis=0)  # one vector is a third of all rows
    vectors = frame(spark, (rows.astype(int) if kind == "long" else rows).tolist(), kind)
    model = fit_whitening(vectors)
    centred = rows - rows.mean(axis=0)
    variances, turned = np.linalg.eigh(centred.T @ centred / len(rows))
    assert model.n == len(rows) and list(model.sums) == rows.sum(axis=0).tolist()
    assert np.allclose(model.variances, variances[::-1], rtol=1e-8)
    found = vectors.withColumn("values", whitened(model, "embedding", 4))
    values = np.array([row["values"] for row in found.orderBy("vec_id").collect()])
    expected = (centred @ turned / np.sqrt(variances))[:, ::-1][:, :4]
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-6)
    assert identity_error(found, "values") < 1e-9


def test_directions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(2)
    plane = rng.normal(size=(50, 2)) @ rng.normal(size=(2, 5)) + 3
    model = fit_whitening(frame(spark, plane.tolist()))
    assert len(model.variances) == 2 and sum(model.explained) == pytest.approx(1)
    assert len(fit_whitening(frame(spark, [[1.0, 2.0]] * 3)).variances) == 0


def test_odd_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0], [1.0, 2.0, 3.0], [1.0, 2.0], [3.0, 1.0], [2.0, 5.0]]
    vectors = frame(spark, odd)
    model = fit_whitening(vectors)
    assert model.n == 3 and model.sums == (6.0, 8.0)
    kept = usable(vectors, "embedding", 2).withColumn("values", whitened(model, "embedding"))
    assert sorted(row["vec_id"] for row in kept.collect()) == [6, 7, 8]
    assert fit_whitening(vectors.where("vec_id < 5")) is None
