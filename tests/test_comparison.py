"""Laws and edge cases of comparisons, the panel over time, and publishing with quarantine."""

import os

import numpy as np
import pytest

from panelkit import operators as op
from panelkit import spec
from panelkit.__main__ import main as cli
from panelkit.operators import comparison
from panelkit.plans import runs
from panelkit.plans.publish import COMPLETE, current_version, merge_release, publish_dataset, publish_with_quarantine, published_paths
from panelkit.sources.readers import path_exists, read_in_file_order, read_observations, table_path
from tests.conftest import data_root
from tests.fixtures import labelled, raw


def folder(name="sf0.001"):
    return os.path.join(data_root(), name)


def panel(spark, values, factor=1.0):
    """Rows of made-up indicators: values[code][region][year]."""
    return labelled(spark, [
        {"indicator_code": code, "object_name": f"Область {r}", "year": 2010 + y, "indicator_value": float(v) * factor}
        for code, rows in values.items() for r, row in enumerate(rows) for y, v in enumerate(row) if v is not None
    ])


@pytest.mark.parametrize("block", [200, 2])
def test_correlations_equal_numpy_and_ignore_scale(spark, monkeypatch, block):
    monkeypatch.setattr(comparison, "BLOCK_ITEMS", block)
    draw = np.random.default_rng(3)
    values = {f"{i}": (draw.normal(size=(6, 5)) + 1e6 * (i == 3)).tolist() for i in range(7)}
    values["flat"] = [[4] * 5] * 6
    values["part"] = [[1, None, 2, None, 4]] + [[None] * 5] * 5
    values["once"] = [[1] + [None] * 4] + [[None] * 5] * 5
    got = {(r.code_a, r.code_b): (r.points, r.correlation) for r in op.indicator_correlations(panel(spark, values)).collect()}
    want = {}
    for a in values:
        for b in values:
            x, y = (np.array(values[c], dtype=float).ravel() for c in (a, b))
            both = ~np.isnan(x) & ~np.isnan(y)
            if a < b and both.sum() >= 2:
                want[a, b] = (both.sum(), None if "flat" in (a, b) else np.corrcoef(x[both], y[both])[0, 1])
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and (got[k][1] is None if r is None else got[k][1] == pytest.approx(r, abs=1e-6)) for k, (n, r) in want.items())
    scaled = {(r.code_a, r.code_b): r.correlation for r in op.indicator_correlations(panel(spark, values, 1e200)).collect()}
    assert all(scaled[k] == (None if r is None else pytest.approx(r, abs=1e-6)) for k, (_, r) in got.items())


def test_similarity_ignores_scale_and_flat_cells(spark):
    values = {"a": [[1], [2], [4]], "b": [[10], [20], [None]], "flat": [[5], [5], [5]]}
    rows = {(r.region_a[-1], r.region_b[-1]): (r.cells, r.distance) for r in op.region_similarity(panel(spark, values)).collect()}
    assert {k: n for k, (n, _) in rows.items()} == {("0", "1"): 2, ("0", "2"): 1, ("1", "2"): 1}
    assert rows["0", "2"][1] == pytest.approx(3 / np.std([1, 2, 4]))
    again = {(r.region_a[-1], r.region_b[-1]): r.distance for r in op.region_similarity(panel(spark, values, 1000.0)).collect()}
    assert again == {k: pytest.approx(d) for k, (_, d) in rows.items()}
    assert op.region_similarity(panel(spark, values).limit(0)).collect() == []


def test_a_region_of_two_districts_counts_in_both_and_repeated_links_once(spark):
    rows = labelled(spark, [{"object_name": "Область А", "indicator_value": 3.0}, {"object_name": "область А", "indicator_value": 5.0, "source": "Сборник 2022"},
                            {"object_name": "Область Б", "indicator_value": 7.0, "indicator_unit": "тонна"},
                            *({"object_name": d, "object_level": spec.LEVEL_DISTRICT, "indicator_value": 12.0} for d in ("Север", "Юг", "Запад"))])
    links = spark.createDataFrame([(1, "Область А", "А", "Север"), (2, "Область А", "А", "Север"), (3, "область А", "А", "Юг"), (4, "Область Б", "Б", "Север"), (5, "Область Б", "Б", None)],
                                  "link_id bigint, object_name string, region_name string, district_name string")
    got = {r.district_name: (r.regions, r.region_sum, r.region_mean, r.units) for r in op.district_region_consistency(rows, links).collect()}
    assert got == {"Север": (2, 12.0, 6.0, 2), "Юг": (1, 5.0, 5.0, 1)}


def test_reported_rows_of_the_balanced_panel_are_the_latest_values(spark):
    lab = runs.labelled(spark, folder("odd"))
    balanced = op.balanced_panel(lab)
    reported = balanced.where("status = 'reported'").drop("status")
    latest = op.latest_edition_values(lab).select(reported.columns)
    assert reported.exceptAll(latest).count() == latest.exceptAll(reported).count() == 0
    rows = [{"year": 2001, "indicator_value": 1.0}, {"year": 2004, "indicator_value": 4.0}, {"year": 2006, "indicator_value": 9.0, "indicator_unit": "тысяча"}]
    got = [(r.year, r.indicator_value, r.status) for r in op.balanced_panel(labelled(spark, rows)).orderBy("year").collect()]
    assert got == [(2001, 1.0, "reported"), (2002, pytest.approx(2.0), "estimated"), (2003, pytest.approx(3.0), "estimated"), (2004, 4.0, "reported"), (2005, None, "missing"), (2006, 9.0, "reported")]


def test_history_of_values_gives_the_panel_of_any_edition(spark):
    lab = runs.labelled(spark, folder("odd"))
    history = op.values_as_of_edition(lab)
    last = history.agg({"known_from": "max"}).first()[0]
    now, latest = op.known_at(history, last), op.latest_edition_values(lab)
    now = now.select(latest.columns)
    assert now.exceptAll(latest).count() == latest.exceptAll(now).count() == 0
    for edition in (last - 3, last - 10):
        known = op.known_at(history, edition)
        key = [*spec.SERIES_COLUMNS, "year"]
        assert known.count() == known.select(key).distinct().count()
        assert known.where(f"cast(regexp_extract(source, '([0-9]{{4}})$', 1) as int) > {edition}").count() == 0


def test_folding_twice_changes_nothing(spark):
    from pyspark.sql import functions as F

    from panelkit.operators.conflicts import folded

    names = spark.createDataFrame([("  ЁлКА   и  Ель ",), ("\t x",), ("",)], "n string").select(folded(F.col("n")).alias("n"))
    assert [r.n for r in names.collect()] == ["елка и ель", "\t x", ""]
    assert names.where(folded(F.col("n")) != F.col("n")).count() == 0


def test_incomplete_rows_are_set_aside_and_a_failed_gate_keeps_the_old_version(spark, scratch):
    merged = runs.merged(spark, folder())
    aside, passed = publish_with_quarantine(merged, scratch, csv_gzip=False)
    published = spark.read.parquet(current_version(spark, scratch) + "/working.parquet")
    assert passed and aside.count() > 0
    both = published.unionByName(aside.drop("null_columns"))
    assert both.exceptAll(merged).count() == merged.exceptAll(both).count() == 0
    assert op.single_check(op.published_columns(published), "check_nulls").first().status == "ok"
    old = current_version(spark, scratch)
    leaking = merged.withColumn("value_status", merged.value_status.substr(1, 1))  # unknown labels fail a check
    assert not publish_with_quarantine(leaking, scratch, csv_gzip=False)[1]
    assert current_version(spark, scratch) == old


def test_the_newest_publication_is_current(spark, scratch):
    obs, release = table_path(folder(), "observations"), table_path(folder(), "release_update")
    out = os.path.join(scratch, "published")
    publish_dataset(spark, obs, out, csv_gzip=False)
    assert current_version(spark, out) == out
    assert cli(["merge", "--release", release, "--published", out, "--no-csv-gz"]) == 0
    first = current_version(spark, out)
    assert path_exists(spark, f"{first}/{COMPLETE}")
    want = runs.merged(spark, folder()).drop("row_seq")
    got = spark.read.parquet(published_paths(first)["facts"])
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    # Both kinds of facts keep their load order for the catalogue's first names.
    catalogue = spark.read.parquet(published_paths(first)["catalogue"])
    assert sorted(map(tuple, catalogue.collect()), key=repr) == sorted(map(tuple, op.indicator_catalogue(runs.merged(spark, folder())).collect()), key=repr)
    assert {r.dataset: r.rows for r in merge_release(spark, release, out, csv_gzip=False).collect()}["facts"] == want.count()
    few = read_observations(spark, obs).limit(100)
    few.write.parquet(os.path.join(scratch, "few"))
    publish_dataset(spark, os.path.join(scratch, "few"), out, csv_gzip=False)
    assert current_version(spark, out) == out and spark.read.parquet(published_paths(out)["facts"]).count() == 100
    assert cli(["search", "--published", out, "--query", "а"]) == cli(["examples", "--published", out]) == 0


def test_facts_by_year_are_refused_where_load_order_matters(spark, scratch):
    raw(spark, [{"year": 2001}, {"year": 2002}]).drop("row_seq").write.partitionBy("year").parquet(os.path.join(scratch, "f"))
    with pytest.raises(ValueError, match="partitioned by year"):
        read_in_file_order(spark, os.path.join(scratch, "f"))


def _splice(rows):
    """Editions from new to old: {year: (value, edition, factor)} of one series' {edition: {year: value}}."""
    result = {}
    for edition in sorted(rows, key=lambda e: -1 if e is None else e, reverse=True):
        own = rows[edition]
        both = [y for y in own if y in result]
        fits = both and all(own[y] > 0 and result[y][0] > 0 for y in both)
        factor = 1.0 if not result else sum(result[y][0] for y in both) / sum(own[y] for y in both) if fits else None
        result |= {y: (v * (1 if factor is None else factor), edition, factor) for y, v in own.items() if y not in result}
    return result


def test_spliced_series_equal_a_plain_loop(spark):
    lab = runs.labelled(spark, folder("sf0.001"))
    key = [*spec.SERIES_COLUMNS, "indicator_unit"]
    series = {}
    for r in lab.where("value_status = 'ok' and not isnan(indicator_value)").orderBy("row_seq").collect():
        tail = (r.source or "")[-4:]
        edition = int(tail) if len(tail) == 4 and tail.isascii() and tail.isdigit() else None
        series.setdefault(tuple(r[c] for c in key), {}).setdefault(edition, {})[r.year] = r.indicator_value
    want = {(*k, y): v for k, rows in series.items() for y, v in _splice(rows).items()}
    got = {(*(r[c] for c in key), r.year): (r.value, r.edition_year, r.factor) for r in op.spliced_series(lab).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == (pytest.approx(v), e, None if f is None else pytest.approx(f)) for k, (v, e, f) in want.items())


def test_updated_reference_tables_equal_a_rebuild(spark, scratch):
    from panelkit.plans.reference_tables import reference_rows, store_reference_tables, update_reference_tables

    for name in ("sf0.001", "odd"):
        out = os.path.join(scratch, name)
        store_reference_tables(runs.labelled(spark, folder(name)), out)
        obs, release = runs.observations(spark, folder(name)), runs.release_rows(spark, folder(name))
        merged = runs.merged(spark, folder(name))
        want = reference_rows({"catalogue": op.indicator_catalogue(merged), "objects": op.territory_reference(merged), "sections": op.section_coverage(merged)})
        once = update_reference_tables(obs, release, out)
        assert sorted(map(tuple, reference_rows(once).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
        again = update_reference_tables(merged.drop("value_status"), release, out)
        assert sorted(map(tuple, reference_rows(again).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_identifying_columns_store_hashes_of_values(spark, monkeypatch):
    from panelkit.operators import keys

    stored = []
    monkeypatch.setattr(keys, "written", lambda df, name: stored.append(df) or df.limit(0))
    op.identifying_columns(raw(spark, [{"year": 2001}, {"year": 2002}, {"year": 2002}, {"year": 2002, "source": None}]))
    assert {kind for _, kind in stored[0].dtypes} == {"bigint"} and stored[0].count() == 3


def test_identifying_columns_equal_brute_force(spark):
    from itertools import combinations

    from panelkit.operators.keys import DESCRIPTIVE_COLUMNS as columns

    for df, limit in ((runs.observations(spark, folder()), 0.01), (runs.observations(spark, folder()), 0.0), (raw(spark, [{"year": 1}, {"year": 1}, {"year": 2}]), 0.0), (raw(spark, [{}]).limit(0), 0.0)):
        rows = df.select(*columns).distinct().toPandas()
        want = {}
        for size in range(1, len(columns) + 1) if len(rows) else ():
            for s in combinations(columns, size):
                shared = int(rows.duplicated(list(s), keep=False).sum())
                if shared <= limit * len(rows):
                    want[", ".join(s)] = shared
            if want:
                break
        assert {r.key_columns: r.shared for r in op.identifying_columns(df, limit).collect()} == want


def test_ranked_search_equals_brute_force_and_forgives_a_wrong_letter(spark):
    import re

    def triples(text):
        words = re.findall(r"[^\W_]+", text.lower().replace("ё", "е"))
        return {f"  {w} "[i : i + 3] for w in words for i in range(len(w) + 1)}

    names = ["Среднемесячная заработная плата", "Заработок, всего", "Численность населения", "Ёлки (хвойные)", None]
    catalogue = spark.createDataFrame([(f"{i:02}", n, "Труд", None) for i, n in enumerate(names)] + [(None, "Заработная плата", None, "рубль")], "indicator_code string, indicator_name string, section string, primary_unit string")
    queries = [("зароботная плата", None), ("ПЛАТА заработная", "indicator_name"), ("елки", "indicator_name"), ("труд", "section"), ("рубли", "primary_unit"), ("!", None), (None, None), ("x", "unit")]
    requests = spark.createDataFrame([(i, *q) for i, q in enumerate([*queries, queries[0]])], "request_id bigint, query string, field string")
    want = []
    rows = [tuple(r) for r in catalogue.collect()]
    for i, (query, field) in enumerate([*queries[:6], None, None, queries[0]][:6] + [(None, None), (None, None), queries[0]]):
        wanted, at = triples(query or ""), ["indicator_code", "indicator_name", "section", "primary_unit"].index(field or "indicator_name")
        found = [(-len(wanted & triples(r[at])) / len(wanted), len(triples(r[at])), r[0] is None, r[0] or "", r) for r in rows if wanted and r[at]]
        want += [(i, k + 1, *f[4], -f[0]) for k, f in enumerate(sorted(f for f in found if f[0] <= -0.5))]
    got = sorted(map(tuple, op.ranked_catalogue_search(catalogue, requests).collect()), key=lambda r: r[:2])
    assert got == want and any(r[0] == 0 and r[3] == "Заработная плата" for r in got)
    assert [r.request_id for r in op.review_ranked_requests(requests).where("reason is not null").orderBy("request_id").collect()] == [5, 6, 7]
