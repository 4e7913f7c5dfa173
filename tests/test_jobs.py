"""Sources, sinks, publishing, validation and streaming jobs, end to end."""

import math
import os
import time

import pytest
from pyspark.errors import AnalysisException

from panelkit import operators as op
from panelkit import spec
from panelkit.plans import runs
from panelkit.plans.publish import publish_dataset
from panelkit.plans.validate import validate_dataset, validate_sample
from panelkit.sources.inventory import dataset_inventory
from panelkit.sources.readers import read_labelled, read_observations, scan_full_or_sample, table_path
from panelkit.sources.sinks import read_csv, write_csv, write_parquet
from panelkit.streaming.release_stream import (
    drain,
    read_release_stream,
    stream_label_append,
    stream_section_coverage,
    stream_status_counts,
)
from tests.conftest import data_root
from tests.fixtures import labelled

SMALL = "sf0.001"


def _dir(name=SMALL):
    return os.path.join(data_root(), name)


def _tricky(spark):
    # Made-up text with separators, quotes, a newline, edge spaces and an empty value.
    return labelled(
        spark,
        [
            {"comment": ' a;b "quoted"\nnext line ', "object_oktmo": "01000000", "indicator_value": float("nan")},
            {"comment": "", "indicator_unit": None, "indicator_value": -99999999.0},
            {"indicator_name": "Ёмкость  коек ", "indicator_value": None},
        ],
    )


def _rows(df):
    out = []
    for r in df.orderBy("row_seq").collect():
        out.append(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return out


def test_missing_input_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_observations(spark, "/nonexistent/observations.parquet").count()


def test_codes_keep_leading_zeros(spark):
    df = read_observations(spark, table_path(_dir(), "observations"))
    assert dict(df.dtypes)["object_oktmo"] == "string"
    assert df.where("object_oktmo LIKE '0%'").count() > 0


@pytest.mark.parametrize("codec", ["zstd", "snappy", "lz4", "none"])
def test_parquet_round_trip(spark, scratch, codec):
    df = _tricky(spark)
    path = write_parquet(df, os.path.join(scratch, "facts.parquet"), codec)
    back = spark.read.schema(spec.LABELLED_SCHEMA).parquet(path)
    assert _rows(back) == _rows(df)
    write_parquet(df.limit(1), path, codec)
    assert spark.read.parquet(path).count() == 1


def test_unknown_codec_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        write_parquet(_tricky(spark), os.path.join(scratch, "x.parquet"), "brotli9")


@pytest.mark.parametrize("gzip", [False, True])
def test_csv_round_trip(spark, scratch, gzip):
    df = _tricky(spark)
    path = write_csv(df.repartition(2), os.path.join(scratch, "facts.csv"), gzip=gzip)
    back = read_csv(spark, path, spec.LABELLED_SCHEMA)
    assert _rows(back) == _rows(df)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert all(f.endswith(".csv.gz") for f in parts) if gzip else all(f.endswith(".csv") for f in parts)
    with open(os.path.join(path, sorted(parts)[0]), "rb") as fh:
        head = fh.read(200)
    if not gzip:
        assert head.startswith(b"row_seq;section;")


def test_scan_full_or_sample_falls_back_to_first_sample(spark, scratch):
    df = _tricky(spark)
    write_parquet(df.limit(1), os.path.join(scratch, "sample_200.parquet"))
    write_parquet(df, os.path.join(scratch, "sample_1000.parquet"))
    got, path = scan_full_or_sample(spark, os.path.join(scratch, "full.parquet"), scratch + "/sample_*.parquet")
    assert path.endswith("sample_1000.parquet") and got.count() == 3
    write_parquet(df.limit(2), os.path.join(scratch, "full.parquet"))
    got, path = scan_full_or_sample(spark, os.path.join(scratch, "full.parquet"), scratch + "/sample_*.parquet")
    assert path.endswith("full.parquet") and got.count() == 2


def test_publish_writes_every_output_and_reruns_whole(spark, scratch):
    obs = table_path(_dir(), "observations")
    out = publish_dataset(spark, obs, scratch)
    got = {r.dataset: (r.rows, r.columns) for r in out.collect()}
    lab = read_labelled(spark, obs)
    assert got["facts"] == (lab.count(), 15)
    assert got["catalogue"] == (op.indicator_catalogue(lab).count(), 4)
    assert got["objects"] == (op.territory_reference(lab).count(), 4)
    assert got["sections"] == (op.section_coverage(lab).count(), 6)
    quotas = sum(r.quota for r in op.stratum_quotas(lab).collect())
    assert got["sample"] == (min(1000, quotas), 15)
    for name in ("facts.csv.gz", "catalogue.csv", "objects.csv", "sections.csv", "sample.csv", "preview.csv"):
        assert os.path.isdir(os.path.join(scratch, name))
    preview = read_csv(spark, os.path.join(scratch, "preview.csv"), spec.PUBLISHED_SCHEMA)
    assert preview.selectExpr("max(char_length(comment)) AS m").collect()[0].m <= 40
    again = {r.dataset: (r.rows, r.columns) for r in publish_dataset(spark, obs, scratch).collect()}
    assert again == got
    inv = {r.dataset: r for r in dataset_inventory(spark, {"a": os.path.join(scratch, "facts.parquet"), "b": "/nope"}).collect()}
    assert inv["a"].status == "present" and inv["a"].size_mib > 0 and inv["b"].status == "missing"


def test_validation_writes_reports_and_gives_a_verdict(spark, scratch):
    lab = read_labelled(spark, table_path(_dir(), "observations"))
    v = validate_dataset(lab, scratch).collect()[0]
    assert v.n_ok + v.n_warn + v.n_ignored + v.n_fail == 7
    for name in ("checks", "profile", "profile_metrics", "section_summary"):
        assert spark.read.parquet(os.path.join(scratch, f"{name}.parquet")).count() > 0
    checks = {r.name: r.status for r in spark.read.parquet(os.path.join(scratch, "checks.parquet")).collect()}
    assert checks["Row count"] == "warn"
    facts = op.published_columns(lab)
    profile = spark.read.parquet(os.path.join(scratch, "profile.parquet")).collect()[0].asDict()
    expected = op.dataset_profile(facts).collect()[0].asDict()
    assert profile.keys() == expected.keys()
    assert all(math.isclose(profile[k], v) if isinstance(v, float) else profile[k] == v for k, v in expected.items())
    report = {r.position: (r.name, r.status, r.metric) for r in op.quality_report(facts).collect()}
    written = {r.position: (r.name, r.status, r.metric) for r in spark.read.parquet(os.path.join(scratch, "checks.parquet")).collect()}
    assert written == report
    s = validate_sample(lab, os.path.join(scratch, "sample")).collect()[0]
    sample_checks = spark.read.parquet(os.path.join(scratch, "sample", "checks.parquet"))
    assert sample_checks.where("name = 'Row count'").collect()[0].status == "ok"
    assert s.n_ok + s.n_warn + s.n_ignored + s.n_fail == 7


def _split_release(spark, scratch, parts=4):
    """The release rows written as several files, so a stream sees several batches."""
    src = os.path.join(scratch, "incoming")
    rel = read_observations(spark, table_path(_dir(), "release_update"))
    rel.repartition(parts, "row_seq").write.parquet(src)
    return src, rel


def test_stream_append_resumes_exactly_once(spark, scratch):
    src, rel = _split_release(spark, scratch)
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    first = stream_label_append(read_release_stream(spark, src, max_files_per_trigger=1), table, ck, available_now=False)
    first.processAllAvailable()
    first.stop()
    # A restart with the same checkpoint continues where the first run stopped.
    drain(stream_label_append(read_release_stream(spark, src, max_files_per_trigger=2), table, ck))
    drain(stream_label_append(read_release_stream(spark, src), table, ck))
    back = spark.read.schema(spec.LABELLED_SCHEMA).parquet(table)
    assert back.count() == rel.count() == back.select("row_seq").distinct().count()
    assert sorted(_rows(back)) == sorted(_rows(op.label_value_status(rel)))


def test_stream_aggregates_equal_batch_results(spark, scratch):
    src, rel = _split_release(spark, scratch)
    lab = op.label_value_status(rel)
    counts_t, cov_t = os.path.join(scratch, "counts"), os.path.join(scratch, "coverage")
    q = stream_status_counts(read_release_stream(spark, src, max_files_per_trigger=1), counts_t, os.path.join(scratch, "ck1"))
    drain(q)
    drain(stream_status_counts(read_release_stream(spark, src), counts_t, os.path.join(scratch, "ck1")))
    batch = lab.where("source IS NOT NULL AND value_status IS NOT NULL").groupBy("source", "value_status").count()
    assert sorted(map(tuple, spark.read.parquet(counts_t).collect())) == sorted(map(tuple, batch.collect()))
    drain(stream_section_coverage(read_release_stream(spark, src, max_files_per_trigger=1), cov_t, os.path.join(scratch, "ck2")))
    got = sorted(map(tuple, spark.read.parquet(cov_t).collect()))
    assert got == sorted(map(tuple, op.section_coverage(lab).collect()))


def test_single_file_streams(spark, scratch):
    path = table_path(_dir(), "release_update")
    drain(stream_label_append(read_release_stream(spark, path), os.path.join(scratch, "t"), os.path.join(scratch, "c")))
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == read_observations(spark, path).count()


def test_merged_release_is_a_complete_version(spark, scratch):
    from panelkit.plans.publish import current_version, publish_merged_release

    obs = read_observations(spark, table_path(_dir(), "observations"))
    rel = read_observations(spark, table_path(_dir(), "release_update"))
    merged = op.apply_release(obs, rel)
    back = spark.read.parquet(publish_merged_release(merged, scratch))
    rows = back.count()
    assert rows == merged.count() == back.select("row_seq").distinct().count()
    folder = current_version(spark, scratch)
    assert spark.read.parquet(folder + "/facts.parquet").columns == list(spec.PUBLISHED_COLUMNS)
    assert read_csv(spark, folder + "/facts.csv.gz", spec.PUBLISHED_SCHEMA).count() == rows
    cat = spark.read.parquet(folder + "/catalogue.parquet")
    assert sorted(map(tuple, cat.collect()), key=repr) == sorted(
        map(tuple, op.indicator_catalogue(merged).collect()), key=repr
    )


def test_search_job_writes_answers_and_rejections(spark, scratch):
    from panelkit.plans.search import answer_search_requests

    cat = spark.createDataFrame(
        [("01", "Зарплата", "Труд", "рубль")],
        "indicator_code string, indicator_name string, section string, primary_unit string",
    )
    reqs = spark.createDataFrame(
        [(1, "зарп", None), (2, "(bad", "indicator_name"), (3, "x", " section")],
        "request_id bigint, query string, field string",
    )
    answers = answer_search_requests(cat, reqs, scratch)
    assert [r.request_id for r in answers.collect()] == [1]
    rejected = {r.request_id: r.reason for r in spark.read.parquet(os.path.join(scratch, "rejected.parquet")).collect()}
    assert set(rejected) == {2, 3} and all(rejected.values())


@pytest.mark.parametrize("fmt", ["parquet", "csv", "csv.gz"])
def test_sinks_round_trip_the_odd_tables_exactly(spark, scratch, fmt):
    lab = read_labelled(spark, table_path(_dir("odd"), "observations"))
    path = os.path.join(scratch, "facts." + fmt)
    if fmt == "parquet":
        write_parquet(lab, path)
        back = spark.read.schema(spec.LABELLED_SCHEMA).parquet(path)
    else:
        write_csv(lab, path, gzip=fmt.endswith("gz"))
        back = read_csv(spark, path, spec.LABELLED_SCHEMA)
    assert back.count() == lab.count()
    # NaN equals NaN under Spark's set semantics, so an empty difference both ways
    # means every row came back with equal values, nulls and text.
    assert back.exceptAll(lab).count() == 0 and lab.exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", ["plain", "with space", "relative"])
def test_merging_into_published_facts_keeps_every_row(spark, scratch, folder):
    from panelkit.plans.publish import COMPLETE, current_version, publish_merged_release

    out = os.path.relpath(os.path.join(scratch, folder)) if folder == "relative" else os.path.join(scratch, folder)
    obs = read_observations(spark, table_path(_dir("sf0.001"), "observations"))
    rel = read_observations(spark, table_path(_dir("sf0.001"), "release_update"))
    first = spark.read.parquet(publish_merged_release(op.apply_release(obs, rel), out))
    old, rows = current_version(spark, out), first.count()
    again = publish_merged_release(op.apply_release(first, rel), out)
    assert spark.read.parquet(again).count() == first.count() == rows
    new = current_version(spark, out)
    assert new != old
    # A version that a stop left without its mark does not count.
    half = os.path.join(out, "versions", "9" * 20 + "-half")
    os.makedirs(half)
    assert not os.path.exists(os.path.join(half, COMPLETE)) and current_version(spark, out) == new


def test_streams_read_files_of_any_age(spark, scratch):
    rows = read_observations(spark, table_path(_dir("sf0.001"), "release_update"))
    for k, days in enumerate((0, 30)):
        part = os.path.join(scratch, f"part{k}")
        rows.where(f"row_seq % 2 = {k}").coalesce(1).write.parquet(part)
        os.makedirs(os.path.join(scratch, "in"), exist_ok=True)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.rename(os.path.join(part, file), os.path.join(scratch, "in", f"{k}.parquet"))
        when = time.time() - days * 86400
        os.utime(os.path.join(scratch, "in", f"{k}.parquet"), (when, when))
    source = os.path.join(scratch, "in")
    drain(stream_label_append(read_release_stream(spark, source, max_files_per_trigger=1), os.path.join(scratch, "t"), os.path.join(scratch, "c")))
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == rows.count()


def test_published_facts_give_the_same_analyses_as_observations(spark, scratch):
    got, want = runs.run_published_analyses(spark, _dir()), runs.run_standard_analyses(spark, _dir())
    rows = sorted(map(tuple, got.collect()), key=repr)
    assert rows == sorted(map(tuple, want.collect()), key=repr)
    assert {r[0] for r in rows} == {"product", "population", "sections", "wages"}
    top = runs.run_top_latest_first_row(spark, _dir()).orderBy("position").collect()
    assert [(r[1], r[2]) for r in sorted(r for r in rows if r[0] == "product")] == [(r.position, r.object_name) for r in top]


def test_each_chosen_input_is_validated(spark):
    got = {r.choice: r for r in runs.run_validate_chosen_input(spark, _dir()).collect()}
    assert got["full"].rows == read_observations(spark, table_path(_dir(), "observations")).count()
    assert got["explicit"].rows == read_observations(spark, table_path(_dir(), "release_update")).count()
    assert got["sample"].rows <= spec.SAMPLE_SIZE
    assert all(r.n_ok + r.n_warn + r.n_ignored + r.n_fail == 7 for r in got.values())


def test_stored_columns_decide_the_schema_check(spark, scratch):
    obs = read_observations(spark, table_path(_dir("sf0.001"), "observations"))
    for name, table, status in (("less", obs.drop("comment"), "fail"), ("more", obs.selectExpr("*", "1 as extra"), "warn")):
        table.write.parquet(os.path.join(scratch, name, "observations.parquet"))
        assert runs.run_check_schema(spark, os.path.join(scratch, name)).first().status == status
        assert runs.run_quality_report(spark, os.path.join(scratch, name)).count() == 7
    with pytest.raises(ValueError, match="comment"):
        read_observations(spark, os.path.join(scratch, "less", "observations.parquet"))


def test_equal_data_in_other_partitions_has_not_changed(spark):
    facts = read_labelled(spark, table_path(_dir(), "observations"))
    assert op.release_comparison(facts, facts.repartition(7, "object_name")).where("changed").count() == 0


def test_facts_partitioned_by_year_prune_on_read(spark, scratch):
    import contextlib
    import io

    obs = table_path(_dir(), "observations")
    got = {r.dataset: (r.rows, r.columns) for r in publish_dataset(spark, obs, scratch, csv_gzip=False, partition_by_year=True).collect()}
    lab = read_labelled(spark, obs)
    assert got["facts"] == (lab.count(), 15)
    facts = spark.read.parquet(os.path.join(scratch, "facts.parquet"))
    assert sorted(facts.columns) == sorted(spec.PUBLISHED_COLUMNS)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        facts.where("year = 2020").explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(year" in out.getvalue()
    assert facts.where("year = 2020").count() == lab.where("year = 2020").count()
