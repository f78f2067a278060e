"""The fact and its rejects, worked out ticket by ticket without Spark."""

from __future__ import annotations

import datetime
import re

import pyarrow.parquet as pq

COLORS = ["BK", "WH", "GY", "BL", "BR", "GL", "MR", "OR", "PK", "PR", "RD", "TN", "YW"]
STRAY = re.compile(r"[ \t\n\v\f\r.a-zB-OQ-Z]")


def rows_of(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def whole(text: str | None) -> int | None:
    """The number a text spells, if it fits 32 bits."""
    spelled = text is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", text)
    return int(text) if spelled and abs(int(text)) < 1 << 31 else None


def minute_of_day(text: str | None) -> int | None:
    """Minute of day of clock text, None for a time that cannot be."""
    text = "NaN" if text is None else text
    if text[-1:] in {"A", "P"}:
        clock = whole(STRAY.sub("0", text[:-1]))
        if clock is None:
            return None
        hour, minute = divmod(clock % 1200, 100)
        hour += 12 * (text[-1] == "P")
    elif text[-1:] and text[-1] in "0123456789":
        if not re.fullmatch(r"\d\d", text[:2]) or not re.fullmatch(r"\d\d", text[-2:]):
            return None
        hour, minute = int(text[:2]), int(text[-2:])
    else:
        return 0
    return hour * 60 + minute if hour < 24 and minute < 60 else None


def expiry_key(text: str | None) -> int | None:
    """Day key of expiry text, None for text that is no number; no text and no date are 1900-01-01."""
    if text is None or text in {"0E-8", "88880088.0"}:
        return 19000101
    return whole(text[:-2])


def day_key(text: str | None) -> int | None:
    return int(datetime.datetime.fromisoformat(text).strftime("%Y%m%d")) if text else None


def color_of(text: str | None) -> str:
    return next((c for c in COLORS if re.match(f"{c[0]}[A-Z]*{c[1]}", (text or "").upper())), "OTH")


def reason_of(ticket: dict) -> tuple[str, str | None] | None:
    """Why the fact refuses a ticket, and the text that is to blame."""
    if ticket["issue_date"] is None:
        return "issue_date", None
    if minute_of_day(ticket["violation_time"]) is None:
        return "violation_time", ticket["violation_time"]
    if expiry_key(ticket["vehicle_expiration_date"]) is None:
        return "vehicle_expiration_date", ticket["vehicle_expiration_date"]
    if ticket["vehicle_year"] is not None and whole(ticket["vehicle_year"]) is None:
        return "vehicle_year", ticket["vehicle_year"]
    return None


class PlainStar:
    """Builds fact rows as dictionaries; ``vehicle`` is the triple a vehicle key stands for."""

    def __init__(self, folder: str) -> None:
        self.tickets = rows_of(folder, "tickets")
        self.late = rows_of(folder, "late_tickets")
        self.violations = {r["violation_code"]: r for r in rows_of(folder, "violation_codes")}
        self.precincts = {r["precinct_code"]: r for r in rows_of(folder, "precincts")}
        first: dict[str, int] = {}
        for code, r in self.precincts.items():
            first[r["borough"]] = min(first.get(r["borough"], int(code)), int(code))
        self.boroughs = {b: 1 + sum(n < own for n in first.values()) for b, own in first.items()}
        vehicles = rows_of(folder, "vehicle_makes")
        self.makes = {r["make"] or "" for r in vehicles if r["record_type"] == "VEH"}
        self.fact = [self.row(t) for t in self.tickets if not reason_of(t)]
        self.rejects = [(t["summons_number"], *reason_of(t)) for t in self.tickets if reason_of(t)]

    def fine(self, ticket: dict) -> int | None:
        violation = self.violations.get(ticket["violation_code"])
        place = self.precincts.get(ticket["violation_precinct"])
        if place and place["flag_below_96th"] == "1":
            return whole(violation["fine_amount_96th_st_below"]) if violation else None
        return whole(violation["fine_amount_other"]) or 0 if violation else 0

    def row(self, t: dict) -> dict:
        place = self.precincts.get(t["violation_precinct"])
        make = (t["vehicle_make"] or "NaN").replace("NaN", "")
        street, house = (None if t[c] == "NaN" else t[c] for c in ("street_name", "house_number"))
        return {
            "parking_violation_key": t["summons_number"], "summons_number": t["summons_number"],
            "plate_id": t["plate_id"],
            "registration_state_key": t["registration_state"] and t["registration_state"].replace("99", "UK"),
            "plate_type": t["plate_type"] and t["plate_type"].replace("999", "UNK"),
            "fine_amount": self.fine(t), "issue_date_key": day_key(t["issue_date"]),
            "violation_key": int(t["violation_code"]) if t["violation_code"] in self.violations else 0,
            "vehicle": (make, t["vehicle_body_type"] or "NaN", color_of(t["vehicle_color"]))
            if make in self.makes else ("UNK", "UNK", "OTH"),
            "issuing_agency_key": t["issuing_agency"],
            "vehicle_expiration_date_key": expiry_key(t["vehicle_expiration_date"]),
            "violation_precinct_key": int(t["violation_precinct"]) if place else 0,
            "issuer_precinct_key": int(t["issuer_precinct"]) if t["issuer_precinct"] in self.precincts else 0,
            "borough_key": self.boroughs[place["borough"]] if place and place["borough"] else 0,
            "time_key": minute_of_day(t["violation_time"]),
            "violation_address": street if house is None or street is None else f"{house} {street}",
            "vehicle_year": whole(t["vehicle_year"])}
