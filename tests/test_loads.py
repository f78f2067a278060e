"""Loads of two batches, of single days and under changed lookups against plain Python."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from kerbstone import catalog, schemas
from kerbstone.sources import landing
from tests.plain_star import PlainStar, day_key, reason_of

NO_VEHICLE = [c for c in schemas.FACT_COLUMNS if c != "vehicle_key"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def plain(folder):
    return PlainStar(folder)


def without_vehicle(rows):
    return Counter(tuple(r[c] for c in NO_VEHICLE) for r in rows)


def test_night_loads_only_newer_tickets(spark, folder, plain):
    high = max(r["summons_number"] for r in plain.fact)
    days = defaultdict(lambda: [0, 0, 0, 0])
    for t in plain.late:
        if t["summons_number"] > high:
            day = days[day_key(t["issue_date"])]
            day[0] += 1
            if reason_of(t):
                day[2] += 1
            else:
                day[1] += 1
                day[3] += plain.fine(t) or 0
    got = catalog.nightly_load(spark, folder).collect()
    assert {r[0]: list(r)[1:] for r in got} == days and len(got) == len(days)


def test_second_batch_adds_only_new_numbers(spark, folder, plain):
    loaded = {r["summons_number"] for r in plain.fact}
    want = [plain.row(t) for t in plain.late if t["summons_number"] not in loaded and not reason_of(t)]
    # Refused tickets of the first batch stay refused, as staging still holds them.
    assert without_vehicle(catalog.incremental_load_second_batch(spark, folder).collect()) == without_vehicle(want)


def test_one_day(spark, folder, plain):
    want = [r for r in plain.fact if r["issue_date_key"] == 20201201]
    assert want and without_vehicle(catalog.load_one_day_partition(spark, folder).collect()) == without_vehicle(want)


def test_written_tables_are_sorted_and_whole(spark, folder, plain):
    got = {r.table_name: r for r in catalog.fact_clustered_write(spark, folder).collect()}
    assert set(got) == set(schemas.STAR_TABLES) and all(r.same_rows and r.sorted_files for r in got.values())
    assert got["fact_parkingviolation"].rows == len(plain.fact)


def contents(run):
    """The rows of landing, staging, fact and rejects."""
    stored = [landing.read_landing(run.spark, run.landing),
              run.spark.read.parquet(f"{run.staging}/stage_parking_violations"),
              run.warehouse.read("fact_parkingviolation"), run.warehouse.read("fact_rejects")]
    return [Counter(map(tuple, t.collect())) for t in stored]


def test_batches_in_order_bring_the_numbers_of_both_together(spark, folder, plain):
    both = [t["summons_number"] for t in [*plain.tickets, *plain.late] if not reason_of(t)]
    loaded = {r["summons_number"] for r in plain.fact}
    in_order = len(plain.fact) + sum(t["summons_number"] not in loaded and not reason_of(t) for t in plain.late)
    assert in_order < len(both)
    assert [tuple(r) for r in catalog.replay_batches_in_order(spark, folder).collect()] == [
        (len(set(both)), len(set(both)), in_order, len(both), True)]
