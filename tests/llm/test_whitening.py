import numpy as np
import pytest

from outbreak_lens.llm.files import new_folder
from outbreak_lens.llm.whitening import Whitening, bidiagonalise, whiten, whitened_embeddings
from tests.conftest import sf_dir

SCHEMA = "vec_id long, embedding array<float>, n string"


def _expected(vectors, components=4):
    """Components of the distinct vectors' covariance, from its eigenvectors."""
    x = np.floor(256 * np.array(vectors, dtype=float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.sum(axis=0) / len(fit)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1]
    white = (x - fit.sum(axis=0) / len(fit)) @ directions[:, :components] / np.sqrt(values[:components])
    deviations = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), deviations, white, values[:components] / values.sum()


def test_whole_table_matches_eigenvectors(spark):
    root = sf_dir("sf0.01")
    got = whitened_embeddings(spark, root).toPandas().sort_values(["vec_id", "component"])
    table = spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").toPandas()
    n, deviations, white, explained = _expected(table["embedding"].tolist())
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    assert (got["deviation"].to_numpy().reshape(-1, 4) == deviations[:, None]).all()
    found = got["whitened"].to_numpy().reshape(-1, 4)
    signs = np.sign((found * white).sum(axis=0))
    assert np.abs(found * signs - white).max() < 1e-7
    assert np.allclose(got["explained"].to_numpy().reshape(-1, 4), explained, rtol=1e-9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (None, [0.0, 2.0, 0.0]), (3, [0.0]), (4, None), (5, [nan, 1.0, 1.0]),
            (6, [1.0, None, 1.0]), (7, [inf, 0.0, 0.0]), (8, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = whiten(df, new_folder(spark, "t")).collect()
    # Three distinct vectors (the empty one is zero throughout) spread in two directions.
    assert {r["n"] for r in got} == {3} and len(got) == 5 * 2
    assert {r["vec_id"] for r in got} == {None, 1, 3, 8}


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [], "")], [(1, [2.0], ""), (2, [2.0], "")]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA), new_folder(spark, "t")).count() == 0


def test_equal_singular_values_are_all_found():
    random = np.random.default_rng(1)
    turn, _ = np.linalg.qr(random.normal(size=(6, 6)))
    gram = turn @ np.diag([9.0, 9.0, 9.0, 4.0, 1.0, 0.0]) @ turn.T
    directions, values = bidiagonalise(lambda p: gram @ p, 6)
    assert np.allclose(values ** 2, [9, 9, 9, 4, 1, 0], atol=1e-9)
    assert np.allclose(directions.T @ directions, np.eye(6)) and np.allclose(directions @ np.diag(values ** 2) @ directions.T, gram)


def test_deviations_are_exact_or_missing():
    fit = Whitening(3, (2 ** 40, 1), np.eye(2), np.ones(2), 2.0, 0.0)
    assert fit.deviations(np.array([[0, 0], [5, 7]])) == [None, None]
    fit = Whitening(3, (2 ** 31, 1), np.eye(2), np.ones(2), 2.0, 0.0)
    assert fit.deviations(np.array([[0, 0], [5, 7]])) == [2 ** 62 + 1, (15 - 2 ** 31) ** 2 + 400]
