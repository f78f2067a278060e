"""The star and its reports against plain Python over the same tables."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbstone import catalog
from kerbstone.plans import reports
from tests.plain_star import PlainStar, minute_of_day, rows_of


@pytest.fixture(scope="module")
def star(spark, odd):
    built = catalog.built_star(spark, odd)
    built["fact_parkingviolation"] = built["fact_parkingviolation"].checkpoint(eager=True)
    return built


@pytest.fixture(scope="module")
def plain(odd):
    return PlainStar(odd)


def rounded(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def grouped(plain, key, *measures):
    """``(key, tickets, *measures)`` of the fact, each measure a function of a group's rows."""
    groups = defaultdict(list)
    for r in plain.fact:
        groups[key(r)].append(r)
    return {k: (len(g), *[m(g) for m in measures]) for k, g in groups.items()}


def fines(rows):
    return sum(r["fine_amount"] or 0 for r in rows)


def real_date(key):
    if not 10**7 <= key < 10**8:
        return None
    try:
        return date(key // 10000, key // 100 % 100, key % 100)
    except ValueError:
        return None


def test_fact_and_rejects(star, plain):
    vehicles = star["dim_vehicle"].select("vehicle_key", F.struct("make", "body_style", "color_code").alias("vehicle"))
    got = star["fact_parkingviolation"].join(vehicles, "vehicle_key").select(*plain.fact[0]).collect()
    assert rounded(got) == rounded(r.values() for r in plain.fact)
    assert rounded(star["fact_rejects"].collect()) == rounded(plain.rejects)
    assert len(got) + len(plain.rejects) == len(plain.tickets)


def test_times(spark, odd, plain):
    texts = {"NaN" if t["violation_time"] is None else t["violation_time"] for t in plain.tickets}
    got = {r.violation_time: r.time_key for r in catalog.normalize_clock(spark, odd).collect()}
    assert got == {t: minute_of_day(t) for t in texts}


def test_reports_of_boroughs_and_agencies(star, plain, odd):
    names = {0: "Unknown", **{k: b for b, k in plain.boroughs.items()}}

    def crossed(rows):
        return sum(0 != r["violation_precinct_key"] != r["issuer_precinct_key"] != 0 for r in rows)

    def known(rows):
        return sum(r["violation_precinct_key"] * r["issuer_precinct_key"] != 0 for r in rows)

    def expired(rows):
        return sum(r["vehicle_expiration_date_key"] != 19000101
                   and (real_date(r["vehicle_expiration_date_key"]) or date.max) < real_date(r["issue_date_key"])
                   for r in rows)

    per = grouped(plain, lambda r: names[r["borough_key"]], known, crossed, expired)
    assert rounded(reports.cross_precinct_issuance(star).collect()) == rounded(
        (b, n, k, c, c / k if k else None) for b, (n, k, c, _) in per.items())
    assert rounded(reports.expired_registration_tickets(star).collect()) == rounded(
        (b, n, e, e / n) for b, (n, _, _, e) in per.items())
    agencies = {r["agency_code"]: r["agency_name"] for r in rows_of(odd, "agencies")}
    total = fines(plain.fact)
    assert rounded(reports.agency_revenue_share(star).collect()) == rounded(
        (a, agencies.get(a), n, f, f / total)
        for a, (n, f) in grouped(plain, lambda r: r["issuing_agency_key"], fines).items())


def test_reports_of_violations(star, plain):
    names = {0: "Unknown", **{k: b for b, k in plain.boroughs.items()}}
    codes = {int(c): r for c, r in plain.violations.items()}
    want = []
    per = grouped(plain, lambda r: (r["borough_key"], r["violation_key"]), fines)
    for borough in {b for b, _ in per}:
        best = sorted((-n, v, f) for (b, v), (n, f) in per.items() if b == borough)[:3]
        want += [(names[borough], i, v, codes[v]["violation_description"] if v else "Unknown", -n, f)
                 for i, (n, v, f) in enumerate(best, 1)]
    assert rounded(reports.top_violations_per_borough(star).collect()) == rounded(want)
    zone = {int(c) for c, r in plain.precincts.items() if r["flag_below_96th"] == "1"}
    want = defaultdict(lambda: [0, 0, 0])
    for r in plain.fact:
        if r["violation_precinct_key"] in zone:
            code, row = codes.get(r["violation_key"]), want[r["violation_key"]]
            row[0] += 1
            row[1] += r["fine_amount"] or 0
            rates = [code[c] for c in ("fine_amount_96th_st_below", "fine_amount_other")] if code else [None]
            row[2] += 0 if None in rates else int(rates[0]) - int(rates[1])
    assert rounded(reports.zone_fine_uplift(star).collect()) == rounded((v, *r) for v, r in want.items())


def test_reports_of_dates_and_places(star, plain):
    def month(r):
        return r["issue_date_key"] // 10000, r["issue_date_key"] // 100 % 100

    def away(rows):
        return sum(r["registration_state_key"] not in ("NY", "UK", None) for r in rows)

    assert rounded(reports.out_of_state_share(star).collect()) == rounded(
        (*m, n, a, a / n) for m, (n, a) in grouped(plain, month, away).items())
    assert rounded(reports.revenue_by_precinct_month(star).collect()) == rounded(
        (*k, *v) for k, v in grouped(plain, lambda r: (r["violation_precinct_key"], *month(r)), fines).items())
    assert rounded(reports.tickets_by_weekday_hour(star).collect()) == rounded(
        (*k, *v) for k, v in grouped(plain, lambda r: (
            real_date(r["issue_date_key"]).strftime("%A"), r["time_key"] // 60)).items())
    daily = grouped(plain, lambda r: real_date(r["issue_date_key"]), fines)
    first, last = date(2020, 7, 1), date(2021, 6, 30)
    assert rounded(reports.daily_revenue_rolling(star).collect()) == rounded(
        (d, n, f, sum(x for other, (_, x) in daily.items() if 0 <= (d - other).days < 7))
        for d, (n, f) in daily.items() if first <= d <= last)


def test_reports_of_vehicles(star, plain):
    def mean(rows):
        known = [r["fine_amount"] for r in rows if r["fine_amount"] is not None]
        return sum(known) / len(known) if known else None

    ages = grouped(plain, lambda r: r["issue_date_key"] // 10000 - r["vehicle_year"] if r["vehicle_year"] else None,
                   mean)
    assert rounded(reports.vehicle_age_at_ticket(star).collect()) == rounded(
        (a, *v) for a, v in ages.items() if a is not None)
    total = len(plain.fact)
    assert rounded(reports.tickets_by_vehicle_make(star).collect()) == rounded(
        (m, n, n / total) for m, (n,) in grouped(plain, lambda r: r["vehicle"][0]).items())
    got = reports.tickets_by_vehicle_color(star).select("color_code", "tickets", "share").collect()
    assert rounded(got) == rounded(
        (c, n, n / total) for c, (n,) in grouped(plain, lambda r: r["vehicle"][2]).items())
    plates = sorted((-n, -f, *k) for k, (n, f) in grouped(
        plain, lambda r: (r["plate_id"], r["registration_state_key"] or ""), fines).items()
        if k[0] not in (None, "BLANKPLATE"))[:100]
    got = [(-r.tickets, -r.total_fines, r.plate_id, r.registration_state_key or "")
           for r in sorted(reports.repeat_offender_plates(star).collect(), key=lambda r: r.plate_rank)]
    assert got == plates


def test_unknown_members(star, plain):
    got = {r.fk_column: (r.rows, r.share) for r in reports.unknown_member_share(star).collect()}
    unknown = {"borough_key": 0, "violation_key": 0, "vehicle": ("UNK", "UNK", "OTH"), "violation_precinct_key": 0,
               "issuer_precinct_key": 0, "registration_state_key": "UK", "plate_type": "UNK",
               "vehicle_expiration_date_key": 19000101}
    counts = {c: sum(r[c] == v for r in plain.fact) for c, v in unknown.items()}
    counts["vehicle_key"] = counts.pop("vehicle")
    assert got == {c: (n, pytest.approx(n / len(plain.fact))) for c, n in counts.items()}


def test_reporting_cube(star, plain):
    want = {}
    for size in range(5):
        for columns in combinations(reports.CUBE_COLUMNS, size):
            def values(r):
                row = {**r, "issue_month": r["issue_date_key"] // 100}
                return (",".join(columns), *[row[c] if c in columns else None for c in reports.CUBE_COLUMNS])

            want |= grouped(plain, values, fines, lambda g: len({r["plate_id"] for r in g} - {None}))
    got = reports.reporting_cube(star).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == want and len(got) == len(want)
