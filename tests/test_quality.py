"""Every branch of the seven quality checks and of the gate."""

import pytest
from pyspark.sql import functions as F

from panelkit import operators as op
from panelkit.operators.quality import CHECK_ORDER
from tests.fixtures import labelled


def _report(df, **kw):
    return {r.position: r for r in op.quality_report(df, **kw).collect()}


def _published(spark, rows):
    return op.published_columns(labelled(spark, rows))


def test_clean_panel_passes_with_expected_warnings(spark):
    df = _published(spark, [{"year": 2001}, {"year": 2020, "object_oktmo": "02000000"}])
    rep = _report(df)
    assert [rep[i].name for i in range(1, 8)] == [
        "Schema",
        "Row count",
        "value_status coverage",
        "Year range",
        "Sentinel leakage",
        "Duplicate primary key",
        "Null values",
    ]
    assert [rep[i].status for i in range(1, 8)] == ["ok", "warn", "ok", "ok", "ok", "ok", "ok"]
    assert rep[2].metric == 2.0


def test_schema_missing_extra_and_both(spark):
    df = _published(spark, [{}])
    assert _report(df.drop("comment"))[1].status == "fail"
    assert _report(df.withColumn("extra", F.lit(1)))[1].status == "warn"
    both = _report(df.drop("comment").withColumn("extra", F.lit(1)))[1]
    assert both.status == "fail" and both.metric == 1.0


def test_missing_column_fails_its_check_and_others_still_run(spark):
    df = _published(spark, [{}]).drop("year", "value_status")
    rep = _report(df)
    assert rep[3].status == "fail" and rep[4].status == "fail" and rep[5].status == "fail"
    assert rep[2].status == "warn" and rep[7].status == "ok"


def test_row_count_threshold_and_sample_mode(spark):
    df = _published(spark, [{}, {"year": 2001}])
    assert _report(df, min_rows=3)[2].status == "warn"
    assert _report(df, min_rows=2)[2].status == "ok"
    assert _report(df, min_rows=3, sample_mode=True)[2].status == "ok"


def test_value_status_share_boundaries_and_unknown_labels(spark):
    ok = [{"indicator_value": 1.0}] * 4
    assert _report(_published(spark, ok + [{"indicator_value": -99999999.0}]))[3].status == "ok"
    seventy_nine = [{"indicator_value": 1.0}] * 79 + [{"indicator_value": -99999999.0}] * 21
    rep = _report(_published(spark, seventy_nine))[3]
    assert rep.status == "warn" and abs(rep.metric - 0.79) < 1e-12
    bad = _published(spark, ok).withColumn("value_status", F.lit("bad"))
    assert _report(bad)[3].status == "fail" and _report(bad)[3].name == "value_status values"
    null_value = _published(spark, ok + [{"indicator_value": None}])
    assert _report(null_value)[3].status == "fail"


def test_year_range_branches(spark):
    def status(years):
        return _report(_published(spark, [{"year": y} for y in years]))[4].status

    assert status([2001, 2020]) == "ok"
    assert status([2002, 2025]) == "warn"
    assert status([2001, 2019]) == "warn"
    empty = _published(spark, [{}]).where(F.lit(False))
    rep = _report(empty)
    assert rep[4].status == "fail" and "empty" in rep[4].detail


def test_sentinel_labelled_ok_fails(spark):
    df = _published(spark, [{"indicator_value": -77777777.0}]).withColumn("value_status", F.lit("ok"))
    rep = _report(df)[5]
    assert rep.status == "fail" and rep.metric == 1.0


def test_duplicate_key_counts_every_row_of_a_repeated_key(spark):
    df = _published(spark, [{"object_name": "Округ 1"}, {"object_name": "Округ 2"}, {"year": 2001}])
    rep = _report(df)[6]
    assert rep.status == "warn" and rep.metric == 2.0


def test_nulls_warn_except_in_value(spark):
    only_value = _published(spark, [{"indicator_value": None}]).withColumn("value_status", F.lit("ok"))
    assert _report(only_value)[7].status == "ok"
    # A null value leaves its status label null, and that label is a published column.
    labelled_null = _report(_published(spark, [{"indicator_value": None}]))[7]
    assert labelled_null.status == "warn" and "value_status" in labelled_null.detail
    rep = _report(_published(spark, [{"indicator_unit": None}]))[7]
    assert rep.status == "warn" and rep.metric == 1.0 and "indicator_unit" in rep.detail


@pytest.mark.parametrize("check", CHECK_ORDER)
def test_single_check_equals_its_report_row(spark, check):
    df = _published(spark, [{"indicator_unit": None}, {"year": 2001, "indicator_value": -99999999.0}])
    full = _report(df)[CHECK_ORDER.index(check) + 1]
    one = op.single_check(df, check).collect()[0]
    assert (one.name, one.status, one.metric) == (full.name, full.status, full.metric)


def _gate(spark, statuses, **kw):
    rows = [(i + 1, f"c{i + 1}", s, None, "") for i, s in enumerate(statuses)]
    report = spark.createDataFrame(rows, "position int, name string, status string, metric double, detail string")
    return op.quality_gate(report, **kw).collect()[0]


def test_gate_strict_mode_ignored_warnings_and_fails(spark):
    statuses = ["ok", "warn", "ok", "ok", "ok", "ok", "ok"]
    assert _gate(spark, statuses).passed is True
    assert _gate(spark, statuses, fail_on_warn=True).passed is False
    g = _gate(spark, statuses, fail_on_warn=True, ignore_warn=["c2"])
    assert g.passed is True and (g.n_warn, g.n_ignored) == (0, 1)
    failing = ["ok", "fail", "ok", "ok", "ok", "ok", "ok"]
    g = _gate(spark, failing, ignore_warn=["c2"])
    assert g.passed is False and g.n_fail == 1 and g.n_ignored == 0
    assert g.n_ok + g.n_warn + g.n_ignored + g.n_fail == 7


def test_precomputed_stats_give_the_same_report(spark):
    from panelkit.operators.quality import check_aggregates

    df = _published(spark, [{"indicator_unit": None}, {"year": 2001, "indicator_value": -99999999.0}])
    stats = df.agg(*check_aggregates(df.columns).values())
    a = sorted(map(tuple, op.quality_report(df).collect()))
    b = sorted(map(tuple, op.quality_report(df, stats=stats).collect()))
    assert a == b
