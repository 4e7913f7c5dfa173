"""Forecasts of series and types of regions, against plain versions and their laws."""

import itertools
import os

import numpy as np
import pytest

from panelkit import operators as op
from panelkit.operators.comparison import k_means, standardised_values
from panelkit.plans import runs
from tests.conftest import data_root
from tests.fixtures import labelled


def series(spark, values):
    """Rows of made-up series of one indicator: values[territory] holds (year, value)."""
    return labelled(spark, [{"object_name": name, "year": y, "indicator_value": float(v)} for name, rows in values.items() for y, v in rows])


def plain_forecast(values, name, target):
    """What is expected for a year, from earlier years alone."""

    def level(name, target):
        own = [v for y, v in values[name] if y < target]
        peers = [v for rows in values.values() for y, v in rows if y < target]
        return own[-1], (sum(own) + sum(peers) / len(peers)) / (len(own) + 1)

    both, total = 0.5, 1.0
    for other, rows in values.items():
        for y, v in rows[1:]:
            if y < target:
                last, usual = level(other, y)
                size = abs(last) + abs(usual)
                both += (usual - last) * (v - last) / size**2
                total += (usual - last) ** 2 / size**2
    last, usual = level(name, target)
    return last + min(1, max(0, both / total)) * (usual - last)


def test_forecasts_equal_a_plain_version(spark):
    draw = np.random.default_rng(5)
    values = {f"Область {k}": [(y, draw.integers(1, 100)) for y in range(2001, 2012) if draw.random() < 0.6] for k in range(8)}
    values["Область один"] = [(2005, 7)]
    got = {r.object_name: r for r in op.series_forecasts(series(spark, values)).collect()}
    assert set(got) == {name for name, rows in values.items() if len(rows) > 1}
    for name, r in got.items():
        last_year, last = values[name][-1]
        assert (r.last_year, r.last_value, r.next_year) == (last_year, last, last_year + 1)
        assert r.forecast == pytest.approx(plain_forecast(values, name, last_year + 1))
        assert r.backtest == pytest.approx(plain_forecast(values, name, last_year))


def test_later_values_leave_a_backtest_unchanged(spark):
    values = {"А": [(2001, 5), (2003, 9), (2004, 4)], "Б": [(2002, 50), (2004, 20), (2005, 30)]}
    before = {r.object_name: r.backtest for r in op.series_forecasts(series(spark, values)).collect()}
    values["А"][-1], values["Б"][1:] = (2004, 1e6), [(2004, -3), (2005, 1)]
    after = {r.object_name: r.backtest for r in op.series_forecasts(series(spark, values)).collect()}
    assert after["А"] == before["А"] and after["Б"] != before["Б"]


def test_forecasts_stay_finite(spark):
    rows = [(1, 1e308), (2, -1e308), (3, 1e308)]
    odd = {"А": rows, "Б": [(1, 0), (2, 0)], "В": [(1, float("nan")), (2, float("inf")), (3, 1)]}
    got = {r.object_name: r for r in op.series_forecasts(series(spark, odd)).collect()}
    assert set(got) == {"А", "Б"} and all(np.isfinite([r.forecast, r.backtest]).all() for r in got.values())
    assert op.series_forecasts(series(spark, {})).count() == 0


def test_forecasts_beat_the_last_value(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = runs.run_series_forecasts(spark, folder).toPandas()
    keys = ["indicator_code", "subsection", "object_name", "object_level", "object_oktmo", "object_okato", "indicator_unit"]
    assert not found.duplicated(keys).any()
    values = op.latest_edition_values(runs.labelled(spark, folder)).select(*keys, "year", "indicator_value").toPandas()
    values = values.sort_values("year")
    values["before"] = values.groupby(keys, dropna=False)["indicator_value"].shift()
    last = found.merge(values, left_on=[*keys, "last_year"], right_on=[*keys, "year"])
    moved = last[last.last_value != last.before]
    assert len(last) == len(found) and len(moved) > 1000
    assert ((moved.backtest - moved.last_value).abs() < (moved.before - moved.last_value).abs()).mean() > 0.55


def test_k_means_finds_the_best_groups():
    points = np.random.default_rng(2).normal(size=(9, 3))
    points = np.vstack([points, points[:1]])
    cost = lambda own: sum(((points[own == g] - points[own == g].mean(axis=0)) ** 2).sum() for g in set(own))
    best = min(cost(np.array(own)) for own in itertools.product(range(3), repeat=len(points)))
    own, distance = k_means(points, 3, 50)
    assert (distance**2).sum() == pytest.approx(best) == pytest.approx(cost(own))
    assert [own[np.flatnonzero(own == g)[0]] for g in range(3)] == [0, 1, 2] and sorted(np.unique(own, return_index=True)[1]) == list(np.unique(own, return_index=True)[1])
    own, distance = k_means(np.array([[1.0], [2.0], [1.0]]), 5, 3)
    assert own.tolist() == [0, 1, 0] and distance.max() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_regions_are_nearest_to_their_own_type(spark, folder):
    facts = runs.labelled(spark, os.path.join(data_root(), folder))
    found = op.region_typology(facts).toPandas().sort_values("object_name").reset_index(drop=True)
    cells = standardised_values(facts).toPandas()
    profiles = cells.pivot_table(index="object_name", columns="indicator_code", values="value", aggfunc="mean").fillna(0)
    assert profiles.index.tolist() == found.object_name.tolist()
    assert found.drop_duplicates("type").type.tolist() == list(range(1, found.type.max() + 1))
    centres = profiles.groupby(found.type.to_numpy()).mean()
    distance = np.stack([np.linalg.norm(profiles - centre, axis=1) for centre in centres.to_numpy()], axis=1)
    own = distance[np.arange(len(found)), found.type - 1]
    assert np.allclose(own, found.distance, atol=1e-6) and (own <= distance.min(axis=1) + 1e-6).all()


def test_regions_without_differences_have_no_type(spark):
    assert op.region_typology(series(spark, {"А": [(2001, 1)], "Б": [(2001, 1)]})).count() == 0
