"""Geolocation upsert rules on a few made-up rows."""

import datetime as dt
from decimal import Decimal

from threatlake.operators import geo

ATTRS = ("country string, country_code string, city string, latitude decimal(10,6), "
         "longitude decimal(10,6), isp string, organization string, asn string")
AS_OF = "2026-10-21 00:00:00"
OLD = dt.datetime(2026, 1, 1)


def test_upsert_moves_updated_at_only_for_new_or_changed_rows(spark):
    same = ("Chile", "CL", "Santiago", Decimal("1.5"), None, "Isp", "Org", "AS1")
    stored = spark.createDataFrame([
        ("192.0.2.1", *same, None),      # unchanged, no time stored: stays NULL
        ("192.0.2.2", *same, OLD),       # unchanged: keeps its time
        ("192.0.2.3", *same, OLD),       # changed: moves to as_of
        ("192.0.2.4", *same, OLD),       # no lookup: untouched
    ], f"src_ip string, {ATTRS}, updated_at timestamp")
    changed = ("Chile", "CL", "Valparaiso", Decimal("1.5"), None, "Isp", "Org", "AS1")
    lookups = spark.createDataFrame([
        ("192.0.2.1", *same), ("192.0.2.2", *same), ("192.0.2.3", *changed),
        ("198.51.100.9", *same),          # new address: as_of
    ], f"src_ip string, {ATTRS}")
    got = {r.src_ip: r for r in geo.upsert_geolocation(stored, lookups, AS_OF).collect()}
    now = dt.datetime(2026, 10, 21)
    assert got["192.0.2.1"].updated_at is None
    assert got["192.0.2.2"].updated_at == OLD
    assert got["192.0.2.3"].updated_at == now and got["192.0.2.3"].city == "Valparaiso"
    assert got["192.0.2.4"].updated_at == OLD
    assert got["198.51.100.9"].updated_at == now
    assert len(got) == 5
