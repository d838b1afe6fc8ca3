"""Whitened coordinates against the eigenvectors of the covariance, computed at once."""

import numpy as np
import pytest

from cellwise.llm import jobs, whitening


def write_vectors(spark, scratch, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(4).write.parquet(f"{scratch}/embeddings.parquet")


def test_embeddings_are_whitened_as_by_a_local_eigendecomposition(spark, scratch):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(400, 20)) * np.linspace(1, 4, 20)).astype(np.float32)
    base[:, 7] = base[:, 3]  # a repeated and a constant dimension: the covariance lacks full rank
    base[:, 9] = 2.5
    vectors = [*base, *[base[0]] * 60, None, [None, *base[1][1:]], [float("nan"), *base[1][1:]], [float("inf"), *base[1][1:]], [], [1.0]]
    write_vectors(spark, scratch, vectors)
    found = jobs.whiten_embeddings(spark, scratch).toPandas()
    x = np.floor(64 * base.astype(float)) + 1000000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T - 1000000, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(found) == 460 * 16 and set(found["n"]) == {n}
    found = found.sort_values(["vec_id", "component"])
    got = found["whitened"].to_numpy().reshape(-1, 16)
    wanted = (x - sums / n) @ axes / np.sqrt(values)
    signs = np.sign((got[:400] * wanted).sum(0))
    assert np.allclose(got[:400], wanted * signs, atol=1e-8) and np.allclose(got[400:], got[0])
    assert np.allclose(found["explained"].to_numpy()[:16], values / np.trace(np.cov(fit.T, bias=True)), rtol=1e-8)
    deviations = found["deviation"].to_numpy().reshape(-1, 16)[:400, 0]
    assert deviations.tolist() == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-8


@pytest.mark.parametrize("vectors, components", [([], 0), ([None], 0), ([[1, 2]], 0), ([[1, 2]] * 3, 0), ([[1, 2, 3], [2, 2, 5]], 1), ([[0, 0, 1], [0, 1, 0], [1, 0, 0]], 2)])
def test_few_vectors_have_few_components(spark, scratch, vectors, components):
    write_vectors(spark, scratch, vectors)
    found = jobs.whiten_embeddings(spark, scratch).toPandas()
    assert len(found) == components * len(vectors) and (found["identity_error"] < 1e-8).all()


def test_nearly_dependent_dimensions_keep_their_component(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-(2**20), 2**20, (300, 3))
    x[:, 2] = x[:, 0] + x[:, 1] + rng.integers(0, 2, 300)  # a condition number whose square is near the end of double precision
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "vector array<long>")
    found = whitening.whitened(rows).toPandas()
    assert set(found["component"]) == {1, 2, 3} and found["identity_error"].iloc[0] < 1e-6
    assert np.isclose(found["explained"].min(), np.linalg.svd(x - x.mean(0))[1][2] ** 2 / ((x - x.mean(0)) ** 2).sum(), rtol=1e-6)
