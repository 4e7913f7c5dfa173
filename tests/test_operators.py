"""Edge cases of the operators, on small panels built by the tests."""

import math

from pyspark.sql import functions as F

from panelkit import operators as op
from panelkit import spec
from tests.fixtures import labelled, raw

NAN = float("nan")


def test_labels_keep_values_and_mark_sentinels(spark):
    df = labelled(
        spark,
        [
            {"indicator_value": 1.5},
            {"indicator_value": -2628.0},
            {"indicator_value": -99999999.0},
            {"indicator_value": -77777777.0},
            {"indicator_value": None},
            {"indicator_value": NAN},
            {"indicator_value": -99999998.0},
        ],
    )
    got = [(r.value_status, r.indicator_value) for r in df.orderBy("row_seq").collect()]
    assert [g[0] for g in got] == ["ok", "ok", "no_data", "hidden", None, "ok", "ok"]
    assert got[2][1] == -99999999.0 and got[3][1] == -77777777.0
    assert math.isnan(got[5][1])


def test_valid_rows_drop_null_status_and_keep_nan(spark):
    df = labelled(spark, [{"indicator_value": None}, {"indicator_value": NAN}, {"indicator_value": -77777777.0}])
    assert [r.row_seq for r in op.valid_rows(df).collect()] == [2]


def test_primary_unit_ties_go_to_smallest_unit(spark):
    units = ["b", "a", "b", "a", "ND", "ND", "ND"]
    df = raw(spark, [{"indicator_unit": u} for u in units])
    assert op.primary_unit(df).collect()[0].primary_unit == "a"


def test_indicator_without_real_unit_keeps_null_unit(spark):
    df = labelled(spark, [{"indicator_unit": "ND"}, {"indicator_unit": "CD"}, {"indicator_unit": None}])
    out = op.attach_primary_unit(df).collect()
    assert len(out) == 3 and all(r.primary_unit is None for r in out)


def test_catalogue_takes_first_seen_section_and_null_code_row(spark):
    df = raw(
        spark,
        [
            {"section": "Z"},
            {"section": "A"},
            {"indicator_code": None, "section": "B", "indicator_unit": "x"},
        ],
    )
    rows = {r.indicator_code: r for r in op.indicator_catalogue(df).collect()}
    assert rows["0001"].section == "Z"
    assert rows[None].section == "B" and rows[None].primary_unit is None
    card = op.catalogue_cardinality(op.indicator_catalogue(df)).collect()[0]
    assert (card.indicators, card.sections) == (2, 2)


def test_first_row_per_key_groups_nulls_and_keeps_whole_row(spark):
    df = labelled(
        spark,
        [
            {"indicator_code": None, "year": 2001},
            {"indicator_code": "X", "year": 2002},
            {"indicator_code": None, "year": 2003},
            {"indicator_code": "X ", "year": 2004},
        ],
    )
    got = sorted((r.indicator_code or "", r.year) for r in op.first_row_per_key(df).collect())
    assert got == [("", 2001), ("X", 2002), ("X ", 2004)]


def test_territory_reference_keeps_every_code_pair(spark):
    df = raw(
        spark,
        [
            {"object_name": "A", "object_oktmo": "1", "object_okato": "1"},
            {"object_name": "A", "object_oktmo": "2", "object_okato": "2"},
            {"object_name": "B", "object_oktmo": "0", "object_okato": "0"},
            {"object_name": "C", "object_oktmo": "0", "object_okato": "0"},
            {"object_name": "C", "object_oktmo": "0", "object_okato": "0"},
        ],
    )
    assert op.territory_reference(df).count() == 4
    assert op.territory_name_conflicts(df).collect()[0].oktmo_codes == ["1", "2"]
    assert op.territory_code_conflicts(df).collect()[0].names == ["B", "C"]


def test_section_coverage_counts_null_code_rows_only_in_share(spark):
    df = labelled(
        spark,
        [
            {"section": None},
            {"section": "S", "indicator_code": None, "indicator_value": -99999999.0},
            {"section": "S", "indicator_code": "1"},
        ],
    )
    rows = op.section_coverage(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.section, r.row_count, r.indicator_count, r.pct_ok) == ("S", 1, 1, 0.5)


def test_section_summary_rounds_share_half_to_even(spark):
    df = labelled(spark, [{"indicator_value": 1.0}] + [{"indicator_value": -99999999.0}] * 15)
    r = op.section_summary(df).collect()[0]
    assert r.pct_ok == "6.2%" and r.years == "2020–2020" and r.position == 1


def test_profile_skips_nan_in_value_metrics(spark):
    df = labelled(spark, [{"indicator_value": 1.0}, {"indicator_value": 3.0}, {"indicator_value": NAN}])
    p = op.dataset_profile(df).collect()[0]
    assert (p.valid_value_min, p.valid_value_max, p.valid_value_mean) == (1.0, 3.0, 2.0)
    assert p.rows_ok == 3 and p.total_regions == 1


def test_profile_metrics_formats(spark):
    df = labelled(spark, [{"indicator_value": -2628.0}] * 929 + [{"indicator_value": -99999999.0}] * 71)
    m = {r.metric: r.value for r in op.profile_metrics(op.dataset_profile(df)).collect()}
    assert m["Total rows"] == "1,000"
    assert m["Rows: ok"] == "929 (92.9%)"
    assert m["Valid value min"] == "-2,628.0000"
    assert m["Year range"] == "2020–2020"
    assert len(m) == 12


def test_mean_pivot_keeps_territories_with_only_old_years(spark):
    df = labelled(
        spark,
        [
            {"object_name": "X", "year": 2015, "indicator_value": 2.0},
            {"object_name": "X", "year": 2015, "indicator_value": 3.0},
            {"object_name": "Y", "year": 2014, "indicator_value": 7.0},
        ],
    )
    grid = {r.object_name: r for r in op.mean_pivot_by_year(df, 2015).collect()}
    assert grid["X"]["2015"] == 2.0
    assert grid["Y"]["2015"] is None


def _ranking_panel(spark):
    return op.indicator_slice(
        labelled(
            spark,
            [
                {"object_name": "X", "year": 2020, "indicator_value": 1.0, "indicator_name": "Валовой региональный продукт"},
                {"object_name": "X", "year": 2020, "indicator_value": 9.0, "indicator_name": "Валовой региональный продукт"},
                {"object_name": "Y", "year": 2020, "indicator_value": 5.0, "indicator_name": "Валовой региональный продукт"},
                {"object_name": "Z", "year": 2019, "indicator_value": 99.0, "indicator_name": "Валовой региональный продукт"},
            ],
        )
    )


def test_rankings_differ_on_repeated_territories(spark):
    s = _ranking_panel(spark)
    t1 = [(r.object_name, r.indicator_value) for r in op.top_latest_first_row(s).orderBy("position").collect()]
    t2 = [(r.object_name, r.indicator_value) for r in op.top_latest_max_row(s).orderBy("position").collect()]
    t3 = [(r.object_name, r.indicator_value) for r in op.top_latest_rows(s).orderBy("position").collect()]
    t4 = [(r.object_name, r.indicator_value) for r in op.top_rows_all_years(s).orderBy("position").collect()]
    assert t1 == [("Y", 5.0), ("X", 1.0)]
    assert t2 == [("X", 9.0), ("Y", 5.0)]
    assert t3 == [("X", 9.0), ("Y", 5.0), ("X", 1.0)]
    assert t4 == [("Z", 99.0), ("X", 9.0), ("Y", 5.0), ("X", 1.0)]


def test_nan_rows_rank_last_or_not_at_all(spark):
    name = "Валовой региональный продукт"
    s = op.indicator_slice(
        labelled(
            spark,
            [
                {"object_name": "A", "indicator_value": NAN, "indicator_name": name},
                {"object_name": "B", "indicator_value": 4.0, "indicator_name": name},
            ],
        )
    )
    assert [r.object_name for r in op.top_latest_first_row(s).collect()] == ["B"]
    assert [r.object_name for r in op.top_latest_max_row(s).orderBy("position").collect()] == ["B", "A"]
    assert [r.object_name for r in op.top_rows_all_years(s).orderBy("position").collect()] == ["B", "A"]


def test_empty_slice_gives_empty_rankings(spark):
    s = op.indicator_slice(labelled(spark, [{"indicator_name": "другое"}]))
    assert op.top_latest_first_row(s).count() == 0
    assert op.latest_year_rows(s).count() == 0


def test_slice_is_case_sensitive_and_skips_null_names(spark):
    df = labelled(
        spark,
        [
            {"indicator_name": "Валовой региональный продукт"},
            {"indicator_name": "ВАЛОВОЙ РЕГИОНАЛЬНЫЙ ПРОДУКТ"},
            {"indicator_name": None},
        ],
    )
    assert op.indicator_slice(df).count() == 1


def test_search_ignores_case_by_unicode_rules(spark):
    cat = spark.createDataFrame(
        [("1", "Зарплата", "s", "u"), ("2", None, "s", "u"), ("3", "Ёлка", "s", "u")],
        "indicator_code string, indicator_name string, section string, primary_unit string",
    )
    assert [r.indicator_code for r in op.search_catalogue(cat, "зарплата").collect()] == ["1"]
    assert [r.indicator_code for r in op.search_catalogue(cat, "ёлка").collect()] == ["3"]


def test_search_batch_rejects_bad_requests_and_answers_repeats(spark):
    cat = spark.createDataFrame(
        [("01", "Зарплата", "Труд", "рубль"), ("02", "Площадь", "Земля", None)],
        "indicator_code string, indicator_name string, section string, primary_unit string",
    )
    reqs = spark.createDataFrame(
        [
            (1, "зарплата", None),
            (2, "зарплата", "indicator_name"),
            (3, "(семейные", "indicator_name"),
            (4, "x", "unit"),
            (5, None, "section"),
            (6, "", "primary_unit"),
            (7, "^0", "indicator_code"),
        ],
        "request_id bigint, query string, field string",
    )
    got = sorted((r.request_id, r.indicator_code) for r in op.search_catalogue_batch(cat, reqs).collect())
    assert got == [(1, "01"), (2, "01"), (6, "01"), (7, "01"), (7, "02")]
    reasons = {r.request_id: r.reason for r in op.review_search_requests(reqs).collect()}
    assert reasons[3] and reasons[4] and reasons[5]
    assert reasons[1] is None and reasons[6] is None


def test_preview_cuts_by_code_points(spark):
    name = "Ж" * 61
    df = labelled(spark, [{"indicator_name": name, "comment": " " + "к" * 50}, {"comment": None}])
    out = op.preview_truncate(df).orderBy("row_seq").collect()
    assert len(out[0].indicator_name) == 60 and len(out[0].comment) == 40 and out[0].comment[0] == " "
    assert out[1].comment is None


def test_quotas_round_half_to_even(spark):
    df = labelled(spark, [{"section": "A"}] * 5 + [{"section": "B"}] * 5)
    quotas = {r.section: r.quota for r in op.stratum_quotas(df, 5).collect()}
    assert quotas == {"A": 2, "B": 2}
    assert op.stratified_sample(df, 5).count() == 4


def test_sample_gives_small_strata_their_quota(spark):
    df = labelled(spark, [{"section": "A"}] * 98 + [{"section": "B"}, {"section": "C"}])
    quotas = {r.section: r.quota for r in op.stratum_quotas(df, 10).collect()}
    assert quotas == {"A": 10, "B": 1, "C": 1}
    assert op.stratified_sample(df, 10).count() == 10


def test_sample_larger_than_table_returns_every_row_once(spark):
    df = labelled(spark, [{"section": s} for s in "ABCDE"] + [{"section": None}])
    got = sorted(r.row_seq for r in op.stratified_sample(df, 100).collect())
    assert got == [1, 2, 3, 4, 5]


def test_sample_is_the_same_under_any_partitioning(spark):
    rows = [{"section": f"S{i % 7}", "object_level": ["Регион", "Страна"][i % 2]} for i in range(3000)]
    df = labelled(spark, rows)
    a = sorted(r.row_seq for r in op.stratified_sample(df.repartition(1), 200, 7).collect())
    b = sorted(r.row_seq for r in op.stratified_sample(df.repartition(13, "year"), 200, 7).collect())
    assert a == b
    assert len(a) == len(set(a)) == min(200, sum(r.quota for r in op.stratum_quotas(df, 200).collect()))
    per_stratum = {}
    for r in op.stratified_sample(df, 200, 7).collect():
        per_stratum[(r.section, r.object_level)] = per_stratum.get((r.section, r.object_level), 0) + 1
    quotas = {(r.section, r.object_level): r.quota for r in op.stratum_quotas(df, 200).collect()}
    assert all(per_stratum[k] <= quotas[k] for k in per_stratum)


def test_duplicate_key_groups_share_code_across_districts(spark):
    df = labelled(
        spark,
        [
            {"object_name": "Округ 1", "object_level": spec.LEVEL_DISTRICT, "object_oktmo": "00000000"},
            {"object_name": "Округ 2", "object_level": spec.LEVEL_DISTRICT, "object_oktmo": "00000000"},
        ],
    )
    r = op.duplicate_key_groups(df).collect()[0]
    assert (r.rows, r.territories, r.sources, r.ok_values) == (2, 2, 1, 1)


def test_unit_conflicts_list_units_with_counts(spark):
    df = raw(spark, [{"indicator_unit": u} for u in ["b", "a", "b", "ND", None]])
    r = op.unit_conflicts(df).collect()[0]
    assert r.units == ["a", "b"] and r.unit_rows == [1, 2]


def test_latest_edition_wins_then_later_row(spark):
    df = labelled(
        spark,
        [
            {"source": "Сборник 2019", "indicator_value": 1.0},
            {"source": "Сборник 2021", "indicator_value": 2.0},
            {"source": "Сборник 2021", "indicator_value": 3.0},
            {"source": None, "indicator_value": 4.0},
            {"source": "Сборник 2030", "indicator_value": NAN},
        ],
    )
    r = op.latest_edition_values(df).collect()[0]
    assert (r.indicator_value, r.row_seq) == (3.0, 3)


def test_release_replaces_whole_editions_and_is_idempotent(spark):
    old = raw(
        spark,
        [
            {"source": "E 2020", "indicator_value": 1.0},
            {"source": "E 2021", "indicator_value": 2.0},
            {"source": None, "indicator_value": 3.0},
        ],
    )
    new = raw(spark, [{"row_seq": 10, "source": "E 2021", "indicator_value": 5.0}])
    merged = op.apply_release(old, new)
    assert sorted(r.row_seq for r in merged.collect()) == [1, 3, 10]
    again = op.apply_release(merged, new)
    assert sorted(r.row_seq for r in again.collect()) == [1, 3, 10]
    clash = raw(spark, [{"row_seq": 1, "source": "E 2022", "indicator_value": 9.0}])
    got = {r.row_seq: r.indicator_value for r in op.apply_release(old, clash).collect()}
    assert got[1] == 9.0 and len(got) == 3


def test_release_diff_compares_sorted_value_lists(spark):
    old = raw(
        spark,
        [
            {"source": "E 2021", "year": 2001, "indicator_value": 1.0},
            {"source": "E 2021", "year": 2002, "indicator_value": NAN},
            {"source": "E 2021", "year": 2002, "indicator_value": None},
            {"source": "E 2021", "year": 2003, "indicator_value": 7.0},
            {"source": "E 2020", "year": 2004, "indicator_value": 7.0},
        ],
    )
    new = raw(
        spark,
        [
            {"row_seq": 11, "source": "E 2021", "year": 2001, "indicator_value": 2.0},
            {"row_seq": 12, "source": "E 2021", "year": 2002, "indicator_value": None},
            {"row_seq": 13, "source": "E 2021", "year": 2002, "indicator_value": NAN},
            {"row_seq": 14, "source": "E 2021", "year": 2005, "indicator_value": 8.0},
        ],
    )
    got = {r.year: r for r in op.release_diff(old, new).collect()}
    assert set(got) == {2001, 2003, 2005}
    assert got[2001].change == "restated" and got[2001].old_values == [1.0] and got[2001].new_values == [2.0]
    assert got[2003].change == "withdrawn" and got[2003].n_new == 0
    assert got[2005].change == "added" and got[2005].new_values == [8.0]


def test_catalogue_diff_finds_added_removed_and_changed(spark):
    cols = "indicator_code string, indicator_name string, section string, primary_unit string"
    before = spark.createDataFrame([("1", "a", "s", "u"), ("2", "b", "s", "u"), (None, "n", "s", None)], cols)
    after = spark.createDataFrame([("1", "a", "s", "v"), ("3", "c", "s", "u"), (None, "n", "s", None)], cols)
    got = {r.indicator_code: r.change for r in op.catalogue_diff(before, after).collect()}
    assert got == {"1": "changed", "2": "removed", "3": "added"}


def test_counts_of_nulls_per_column(spark):
    df = labelled(spark, [{"indicator_unit": None, "indicator_value": NAN}, {"indicator_value": None}])
    got = {r.column_name: (r.nulls, r.nans) for r in op.null_counts_by_column(op.published_columns(df)).collect()}
    assert got["indicator_unit"] == (1, 0)
    assert got["indicator_value"] == (1, 1)
    assert got["value_status"] == (1, 0)
    assert len(got) == 15


def test_approx_profile_is_exact_on_small_counts(spark):
    df = labelled(spark, [{"indicator_code": str(i), "source": f"E {i % 7}"} for i in range(90)])
    exact = op.dataset_profile(df).collect()[0].asDict()
    approx = op.approx_dataset_profile(df).collect()[0].asDict()
    assert exact == approx


def test_approx_quantiles_are_values_near_the_exact_rank(spark):
    df = labelled(spark, [{"indicator_value": float(v)} for v in range(1, 1001)])
    r = op.approx_value_quantiles(df).collect()[0]
    assert r.n_values == 1000
    for q, p in ((r.q25, 250), (r.q50, 500), (r.q75, 750)):
        assert abs(q - p) <= 10


def test_approx_distinct_series_tell_null_from_value(spark):
    df = raw(spark, [{"subsection": None, "object_name": "A"}, {"subsection": "A", "object_name": None}])
    r = op.approx_distinct_series(df).collect()[0]
    assert (r.rows, r.series) == (2, 2)


def test_latest_year_by_indicator_counts_regions_in_that_year(spark):
    df = labelled(
        spark,
        [
            {"object_name": "A", "year": 2020},
            {"object_name": "B", "year": 2020},
            {"object_name": "C", "year": 2021, "object_level": spec.LEVEL_DISTRICT},
        ],
    )
    r = op.latest_year_by_indicator(df).collect()[0]
    assert (r.latest_year, r.regions_latest) == (2021, 0)


def test_top_every_indicator_uses_each_indicators_latest_year(spark):
    df = labelled(
        spark,
        [
            {"indicator_code": "1", "object_name": "A", "year": 2020, "indicator_value": 5.0},
            {"indicator_code": "1", "object_name": "B", "year": 2021, "indicator_value": 1.0},
            {"indicator_code": "2", "object_name": "A", "year": 2019, "indicator_value": 3.0},
            {"indicator_code": "2", "object_name": "A", "year": 2019, "indicator_value": 8.0},
        ],
    )
    got = sorted((r.indicator_code, r.position, r.object_name, r.indicator_value) for r in op.top_latest_every_indicator(df).collect())
    assert got == [("1", 1, "B", 1.0), ("2", 1, "A", 3.0)]


def test_status_distribution_orders_by_rows(spark):
    df = labelled(spark, [{"indicator_value": -99999999.0}] * 2 + [{"indicator_value": 1.0}] + [{"indicator_value": None}])
    got = [(r.value_status, r.rows, r.position) for r in op.status_distribution(df).orderBy("position").collect()]
    assert got == [("no_data", 2, 1), ("ok", 1, 2)]


def test_district_means_skip_nan(spark):
    df = labelled(
        spark,
        [
            {"object_level": spec.LEVEL_DISTRICT, "indicator_value": 2.0},
            {"object_level": spec.LEVEL_DISTRICT, "indicator_value": NAN},
            {"object_level": spec.LEVEL_DISTRICT, "indicator_value": 4.0},
        ],
    )
    r = op.district_year_means(df).collect()[0]
    assert (r.rows, r.mean_value) == (3, 3.0)


def test_results_do_not_depend_on_partitioning(spark):
    rows = [{"indicator_code": str(i % 5), "object_name": f"T{i % 9}", "year": 2000 + i % 4} for i in range(500)]
    df = labelled(spark, rows)
    for fn in (op.indicator_catalogue, op.first_row_per_key, op.section_coverage, op.top_latest_every_indicator):
        a = sorted(map(tuple, fn(df.repartition(1)).collect()))
        b = sorted(map(tuple, fn(df.repartition(7, F.rand(3))).collect()))
        assert a == b


def test_release_quality_diff_flags_changed_checks(spark):
    before = op.published_columns(labelled(spark, [{"year": 2001}, {"year": 2020, "object_oktmo": "2"}]))
    after = op.published_columns(labelled(spark, [{"year": 2020}, {"year": 2020}]))
    got = {r.position: r for r in op.release_quality_diff(before, after).collect()}
    assert len(got) == 7
    assert got[6].status_before == "ok" and got[6].status_after == "warn" and got[6].changed
    assert not got[1].changed and got[1].name_before == got[1].name_after == "Schema"


def test_bucketed_ranking_equals_a_full_sort(spark):
    from panelkit.operators import sampling

    rows = [{"section": f"S{i % 3}"} for i in range(2000)]
    df = labelled(spark, rows).withColumn("_u", sampling.uniform_key(5))
    sampling_rows = sampling._ROWS_PER_BUCKET
    try:
        sampling._ROWS_PER_BUCKET = 37
        got = sampling.smallest_per_group(df, ["section"], "_u", "row_seq", F.lit(150), 700)
        ids = sorted(r.row_seq for r in got.collect())
    finally:
        sampling._ROWS_PER_BUCKET = sampling_rows
    expected = []
    for s in ("S0", "S1", "S2"):
        part = sorted((r._u, r.row_seq) for r in df.where(F.col("section") == s).collect())
        expected += [rs for _, rs in part[:150]]
    assert ids == sorted(expected)


def test_literal_mode_matches_metacharacters_as_text(spark):
    name = "Крестьянские (фермерские) хозяйства: площадь"
    df = labelled(spark, [{"indicator_name": name}, {"indicator_name": "Крестьянские фермерские хозяйства"}])
    assert op.indicator_slice(df, ["(фермерские)"], literal=True).count() == 1
    assert op.indicator_slice(df, ["(фермерские)"]).count() == 2
    cat = spark.createDataFrame(
        [("1", name, "s", "u"), ("2", "a\\Eb", "s", "u")],
        "indicator_code string, indicator_name string, section string, primary_unit string",
    )
    assert [r.indicator_code for r in op.search_catalogue(cat, "(ФЕРМЕРСКИЕ)", literal=True).collect()] == ["1"]
    assert [r.indicator_code for r in op.search_catalogue(cat, "a\\Eb", literal=True).collect()] == ["2"]
