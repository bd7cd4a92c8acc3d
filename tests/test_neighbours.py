import numpy as np
import pytest

from clicksight.operators.neighbours import nearest


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_nearest_orders_ties_by_place_without_all_differences(metric, monkeypatch):
    rng = np.random.default_rng(0)
    fit, rows = rng.integers(0, 3, (500, 6)).astype(float), rng.integers(0, 3, (70, 6)).astype(float)
    monkeypatch.setattr("clicksight.operators.neighbours.TILE", 5_000)
    found = list(nearest(rows, fit, 9, metric))
    assert len(found) == 7
    apart = rows[:, None] - fit
    every = np.abs(apart).sum(2) if metric == "manhattan" else np.sqrt((apart**2).sum(2))
    expected = np.argsort(every, axis=1, kind="stable")[:, :9]
    assert (np.concatenate([place for place, _ in found]) == expected).all()
    assert np.allclose(np.concatenate([distance for _, distance in found]), np.take_along_axis(every, expected, 1))
