"""Operator laws, each checked against a brute-force version on rows the test builds."""

import random
import uuid
from collections import Counter

from pyspark.sql import functions as F

from kerbstone import schemas, session
from kerbstone.operators import paging, profiling, quality
from kerbstone.operators import relational as rel
from kerbstone.plans import corrections
from kerbstone.sources import landing
from tests.helpers import tickets_df


def scratch(spark, purpose):
    return f"{session.checkpoint_root(spark)}/test-{purpose}-{uuid.uuid4().hex}"


def test_assign_keys_is_dense_ordered_and_partition_free(spark):
    rows = [(f"m{i % 7}", f"b{i % 11}", f"c{i % 3}") for i in range(231)]
    df = spark.createDataFrame(rows, "make string, body string, color string").distinct()
    expected = {t: i + 11 for i, t in enumerate(sorted(set(rows)))}
    for parts in (1, 3, 16):
        got = rel.assign_keys(df.repartition(parts), ["make", "body", "color"], 10, "k",
                              partitions=parts)
        assert {(r[0], r[1], r[2]): r["k"] for r in got.collect()} == expected


def test_new_rows_keeps_copies_and_null_keys(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n")], "k long, v string")
    tgt = spark.createDataFrame([(1,), (3,)], "k long")
    got = Counter(tuple(r) for r in rel.new_rows(src, tgt, "k").collect())
    assert got == Counter({(2, "b"): 2, (None, "n"): 1})
    by_range = Counter(tuple(r) for r in rel.new_rows_by_range(
        src.where(F.col("k").isNotNull()), tgt, "k").collect())
    assert by_range == Counter({(2, "b"): 2})


def test_few_new_rows_are_picked_without_moving_the_others(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n"), (3, "c")], "k long, v string")
        got = rel.new_rows_by_range(src, spark.createDataFrame([(1,), (3,)], "k long"), "k", keys=src.select("k"))
        assert Counter(map(tuple, got.collect())) == Counter({(2, "b"): 2, (None, "n"): 1})
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_seed_if_empty(spark):
    seed = spark.createDataFrame([(0,)], "k int")
    assert rel.seed_if_empty(spark.createDataFrame([], "k int"), seed).count() == 1
    assert rel.seed_if_empty(spark.createDataFrame([(5,)], "k int"), seed).count() == 0


def test_heavy_hitters_match_brute_force(spark):
    # Made-up plates: a few frequent ones among many rare ones and NULLs.
    values = [f"P{i}" for i in range(3000)] + ["HOT"] * 40 + ["WARM"] * 4 + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "plate_id string").repartition(7)
    got = {r[0]: r[1] for r in profiling.heavy_hitters(df, "plate_id", 0.001).collect()}
    counts = Counter(v for v in values if v is not None)
    expected = {k: n for k, n in counts.items() if n >= 0.001 * len(values)}
    assert got == expected


def test_profile_matches_brute_force(spark):
    rows = [("a", None), ("NaN", "x"), ("", "x"), ("a", "y"), (None, "y")]
    df = spark.createDataFrame(rows, "c1 string, c2 string")
    got = {r["column_name"]: tuple(r)[1:] for r in profiling.profile(df).collect()}
    assert got == {"c1": (4, 1, 1, 1, 3), "c2": (4, 1, 0, 0, 2)}
    keys = {r[0]: r[3] for r in profiling.candidate_keys(df).collect()}
    assert keys == {"c1": False, "c2": False}


def test_duplicate_keys_tell_copies_from_versions(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, None), (3, "z")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {r[0]: tuple(r)[1:] for r in quality.duplicate_keys(df, "k").collect()}
    assert got == {1: (2, 1, False), 2: (3, 3, True)}


def _write_table(spark, df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_changed_columns_match_brute_force(spark):
    first_rows = [
        {"summons_number": 1, "plate_id": "A", "violation_code": "7"},
        {"summons_number": 1, "plate_id": "B", "violation_code": "8"},
        {"summons_number": 2, "plate_id": "C", "violation_code": None},
    ]
    late_rows = [
        {"summons_number": 1, "plate_id": "A", "violation_code": "7"},    # a re-send
        {"summons_number": 1, "plate_id": "A", "violation_code": "8"},    # mixes versions
        {"summons_number": 2, "plate_id": "D", "violation_code": None},   # plate changed
        {"summons_number": 2, "plate_id": "D", "violation_code": None},   # its copy
        {"summons_number": 9, "plate_id": "E", "violation_code": "1"},    # a new number
    ]
    root = scratch(spark, "corr")
    first = _write_table(spark, tickets_df(spark, first_rows), f"{root}/first")
    late = _write_table(spark, tickets_df(spark, late_rows), f"{root}/late")
    got = Counter((r[0], tuple(r[1])) for r in corrections.changed_columns(first, late).collect())
    assert got == Counter({(1, ()): 1, (2, ("plate_id",)): 2})


def test_key_ranges_do_not_depend_on_the_split(spark):
    rows = [{"summons_number": k} for k in [5, 7, 7, 9, 12, 12, 12, 20, 31]]
    df = tickets_df(spark, rows)
    expected = Counter(r["summons_number"] for r in rows if r["summons_number"] > 6)
    for ranges in (1, 3, 20):
        got = Counter(r[0] for r in landing.key_ranges(df, 6, ranges).collect())
        assert got == expected


def test_more_tickets_make_more_key_ranges(spark, monkeypatch):
    monkeypatch.setattr(landing, "TICKETS_PER_RANGE", 2)
    cores = spark.sparkContext.defaultParallelism
    df = tickets_df(spark, [{"summons_number": k} for k in range(1, 8 * cores + 1)])
    assert landing.key_ranges(df, 0).rdd.getNumPartitions() > cores


def test_many_pages_share_files(spark):
    # Made-up tickets of one month, in twenty pages.
    rows = [{"summons_number": k, "issue_date": "2020-09-01T00:00:00.000"} for k in range(1, 41)]
    path = scratch(spark, "pages")
    assert landing.extract_land(tickets_df(spark, rows), path, page_size=2) == list(range(2, 41, 2))
    landed = landing.read_landing(spark, path).select("summons_number", "_metadata.file_path").collect()
    assert sorted(r[0] for r in landed) == list(range(1, 41))
    assert len({r[1] for r in landed}) <= landing.MAX_WRITES


def test_a_large_month_is_written_where_it_is_read(spark, monkeypatch):
    monkeypatch.setattr(landing, "TICKETS_PER_FILE", 20)
    # Made-up tickets, read by two tasks: a large month, two small ones and some without a date.
    dates = ["2020-10-01T00:00:00.000", "2020-11-01T00:00:00.000", None]
    rows = [{"summons_number": k, "issue_date": dates[k % 30 // 10] if k % 10 == 0 else "2020-09-01T00:00:00.000"}
            for k in range(1, 401)]
    path = scratch(spark, "large")
    landing.extract_land(tickets_df(spark, rows).coalesce(2), path)
    landed = landing.read_landing(spark, path).select("summons_number", "issue_date", "month_number",
                                                      "_metadata.file_path").collect()
    assert sorted((r[0], r[1]) for r in landed) == [(r["summons_number"], r["issue_date"]) for r in rows]
    files = {m: len({r.file_path for r in landed if r.month_number == m}) for m in (9, 10, 11, None)}
    # Dealt out by ticket number, the month would have up to 18 files.
    assert files == {9: 2, 10: 1, 11: 1, None: 1}


def test_a_day_is_one_file_and_is_read_alone(spark):
    # Made-up tickets of two days, in ten pages that each hold both days.
    rows = [{"summons_number": k, "issue_date": f"2020-09-0{1 + k % 2}T00:00:00.000"} for k in range(1, 41)]
    path = scratch(spark, "days")
    landing.extract_land(tickets_df(spark, rows), path, page_size=4, by_day=True)
    day = landing.read_day(spark, path, 2020, 9, 2)
    assert sorted(r[0] for r in day.select("summons_number").collect()) == list(range(1, 41, 2))
    assert {tuple(r) for r in day.select("year_number", "month_number", "day_number").collect()} == {(2020, 9, 2)}
    assert len(day.inputFiles()) == 1
    assert landing.read_day(spark, path, 2020, 9, 3).count() == 0


def test_resume_after_stop_equals_one_run(spark):
    # Made-up tickets with repeated numbers, some straddling page sizes.
    keys = [1, 2, 2, 2, 3, 4, 4, 5, 6, 6, 6, 6, 7, 8, 9, 9]
    rows = [{"summons_number": k, "issue_date": f"2020-0{1 + k % 3}-01T00:00:00.000",
             "vehicle_color": "BLACK" if k % 2 else None} for k in keys]
    src = tickets_df(spark, rows)
    whole = scratch(spark, "whole")
    landing.extract_land(src, whole, page_size=3)
    one_run = Counter(tuple(r) for r in landing.read_landing(spark, whole).collect())
    assert sum(one_run.values()) == len(keys)
    for stop in (1, 2, 4):
        path = scratch(spark, f"stop{stop}")
        landing.extract_land(src, path, page_size=3, stop_after_pages=stop)
        landing.resume_extract(spark, src, path, page_size=3)
        assert Counter(tuple(r) for r in landing.read_landing(spark, path).collect()) == one_run


def test_orphans_count_null_keys(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,), (2,)], "fk int")
    dim = spark.createDataFrame([(1,)], "pk int")
    refs = [quality.Reference("Q", "fk", "d", "pk", "fk in d")]
    got = {r["fk_value"]: r["rows"] for r in quality.orphans(fact, {"d": dim}, refs).collect()}
    assert got == {"2": 2, None: 1}


def test_staged_schema_has_42_columns():
    assert len(schemas.STAGED_SCHEMA.fields) == 42
    assert len(schemas.LANDED_SCHEMA.fields) == 43


def test_approx_profile_within_five_percent(spark, sf001):
    from kerbstone.sources import tables

    t = tables.read_tickets(spark, sf001)
    exact = {r["column_name"]: tuple(r) for r in profiling.profile(t).collect()}
    for r in profiling.approx_profile(t).collect():
        _, non_null, nulls, _, _, distinct = exact[r["column_name"]]
        assert (r["non_null"], r["nulls"]) == (non_null, nulls)
        assert abs(r["approx_distinct"] - distinct) <= 0.05 * distinct


def test_pages_equal_a_plain_sort(spark):
    rng = random.Random(7)
    keys = sorted([rng.randrange(1, 5000) for _ in range(4000)] + [2500] * 300)
    df = spark.createDataFrame([(k,) for k in rng.sample(keys, len(keys))], "k long")
    for after, sizes in [(0, [1000, 50, 5000]), (2400, [7]), (5000, [10])]:
        above = [k for k in keys if k > after]
        want = []
        for n in sizes:
            bounds = sorted({*above[n - 1::n], *above[-1:]})
            want += [(n, i, low, high, sum(low < k <= high for k in above))
                     for i, (low, high) in enumerate(zip([after, *bounds], bounds), 1)]
        assert sorted(map(tuple, paging.page_plan(df, "k", sizes, after).collect())) == sorted(want)
    for after, n in [(0, 1), (2400, 200), (4000, 9999), (6000, 5)]:
        assert [r[0] for r in paging.first_rows(df, "k", n, after).collect()] == [k for k in keys if k > after][:n]


def test_compaction_keeps_each_row_once(spark):
    # Made-up tickets: copies, versions that differ in one field, empty against missing text.
    path = scratch(spark, "doubled")
    rows = [{"summons_number": n, "issue_date": d and f"{d}T00:00:00.000", "plate_id": p}
            for n, d, p in [(1, "2020-08-01", "A"), (1, "2020-08-01", ""), (1, "2020-08-01", None),
                            (2, "2020-08-02", "A"), (3, None, "A"), (4, "2021-01-01", "A")]]
    for batch in (rows, rows, rows[4:5] * 2):
        landing.extract_land(tickets_df(spark, batch), path, page_size=4)
    landed = {tuple(r) for r in landing.read_landing(spark, path).collect()}
    got = sorted(map(tuple, landing.compact(spark, path).collect()), key=str)
    assert got == [(2020, 8, 8, 4), (2021, 1, 2, 1), (None, None, 4, 1)]
    after = landing.read_landing(spark, path)
    assert Counter(map(tuple, after.collect())) == Counter(landed)
    files = {r[0] for r in after.select("_metadata.file_path").collect()}
    assert len(files) == 3
    assert all(r.rows_before == r.rows_after for r in landing.compact(spark, path).collect())
    assert {r[0] for r in landing.read_landing(spark, path).select("_metadata.file_path").collect()} == files


def test_count_differences_equal_plain_counts(spark):
    rng = random.Random(3)
    left = [rng.randrange(60_000) for _ in range(3000)]
    # Two numbers change places within a block, and one moves to another block.
    right = [*left[5:], left[0] + 1, left[0], left[1] + 9000, 7, 7]
    sides = [spark.createDataFrame([(k,) for k in keys], "k long") for keys in (left, right)]
    a, b = Counter(left), Counter(right)
    got = quality.count_differences(*sides, "k", ("a", "b")).collect()
    assert sorted(map(tuple, got)) == sorted((k, a[k], b[k]) for k in a | b if a[k] != b[k])


def test_staging_reads_each_large_landed_file_in_a_task_of_its_own(spark, monkeypatch):
    rows = [{"summons_number": i, "issue_date": f"2020-{i % 12 + 1:02d}-05T00:00:00.000"} for i in range(240)]
    root = session.work_dir(spark, "balanced")
    landing.extract_land(tickets_df(spark, rows), f"{root}/landing")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Every file here counts as large.
    monkeypatch.setattr(landing, "READ_CONF", {"spark.sql.files.maxPartitionBytes": "1m",
                                               "spark.sql.files.openCostInBytes": "1m"})
    staged = landing.stage_tickets(spark, f"{root}/landing", f"{root}/staging")
    assert staged.count() == 239  # numbers start above 0
    assert len(staged.inputFiles()) == len(landing.read_landing(spark, f"{root}/landing").inputFiles()) == 12
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
