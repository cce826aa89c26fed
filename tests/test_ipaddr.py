"""Address rules against Python's ipaddress module."""

import ipaddress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from threatlake.functions import ipaddr
from threatlake.operators import geo
from threatlake.plans import geolocation
from threatlake.sources.tables import read_table

PUBLIC = ["8.8.8.8", "100.64.0.1", "192.0.0.9", "172.32.0.1", "2606:4700::1111", "fec0::1"]
NOT_PUBLIC = ["10.0.0.1", "172.31.255.255", "224.0.0.1", "198.51.100.7", "::1", "fe80::1",
              "2001:db8::1", "::ffff:8.8.8.8"]
INVALID = ["08.8.8.8", "256.1.1.1", "1.2.3", "1::2::3", "", " 8.8.8.8", "8.8.8.8 ", "1:2:3:4:5:6:7:8:9",
           "::1/128", "fe80::1%", "12345::1", "1.2.3.4.5", "٣.1.1.1"]


def python_public(text):
    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return None
    return not (a.is_private or a.is_loopback or a.is_link_local or a.is_multicast
                or a.is_reserved or a.is_unspecified)


def flags(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "src_ip string")
    return {r.src_ip: (r.valid, r.is_public) for r in ipaddr.with_public_flag(df, "src_ip").collect()}


def test_fixture_addresses(spark):
    got = flags(spark, PUBLIC + NOT_PUBLIC + INVALID)
    for v in PUBLIC:
        assert got[v] == (True, True), v
    for v in NOT_PUBLIC:
        assert got[v] == (True, False), v
    for v in INVALID:
        assert got[v] == (False, False), v


def test_null_address(spark):
    df = spark.createDataFrame([(None,)], "src_ip string")
    row = ipaddr.with_public_flag(df, "src_ip").first()
    assert (row.valid, row.is_public) == (False, False)


octet = st.integers(0, 255)
ipv4 = st.tuples(octet, octet, octet, octet).map(lambda t: ".".join(map(str, t)))
ipv6 = st.integers(0, 2 ** 128 - 1).map(lambda n: str(ipaddress.IPv6Address(n)))
ipv6_full = st.integers(0, 2 ** 128 - 1).map(lambda n: ipaddress.IPv6Address(n).exploded)
special = st.sampled_from(["2001:1::1", "2001:1::2", "2001:3::5", "2001:4:112::9", "2001:20::1",
                           "2001:2f::1", "2002::1", "fc00::1", "ff02::1", "::", "::ffff:1.2.3.4",
                           "64:ff9b::1.2.3.4", "::1.2.3.4", "1::", "fe80::1%eth0", "0.0.0.0",
                           "255.255.255.255", "192.0.0.10", "192.0.0.170"])
junk = st.text(alphabet="0123456789abcdefABCDEF:.% ", max_size=20)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(ipv4, ipv6, ipv6_full, special, junk), min_size=1, max_size=40))
def test_matches_python(spark, values):
    got = flags(spark, values)
    for v in set(values):
        expected = python_public(v)
        assert got[v] == (expected is not None, bool(expected)), v


def test_longest_prefix_country(spark):
    ranges = spark.createDataFrame(
        [("41.0.0.0/8", "A"), ("41.7.0.0/16", "B"), ("41.7.3.0/24", "C"), ("2a0c:8f40::/32", "D"),
         ("2a0c::/16", "E")], "network string, country string")
    ips = spark.createDataFrame(
        [("41.1.1.1",), ("41.7.1.1",), ("41.7.3.9",), ("42.0.0.1",), ("2a0c:8f40::1",),
         ("2a0c:1::1",), ("junk",), (" 41.7.3.9",)], "src_ip string")
    got = {r.src_ip: r.country for r in geo.lookup_country(ips, ranges).collect()}
    assert got == {"41.1.1.1": "A", "41.7.1.1": "B", "41.7.3.9": "C", "42.0.0.1": "Unknown",
                   "2a0c:8f40::1": "D", "2a0c:1::1": "E", "junk": "Unknown", " 41.7.3.9": "Unknown"}


def test_country_lookup_is_an_equi_join(spark):
    ranges = spark.createDataFrame([("41.0.0.0/8", "A")], "network string, country string")
    ips = spark.createDataFrame([("41.1.1.1",)], "src_ip string")
    plan = geo.lookup_country(ips, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def python_country(text, networks):
    """Longest containing network's country (larger name on equal length), else 'Unknown'."""
    try:
        a = ipaddress.ip_address(text)
    except ValueError:
        return geo.UNKNOWN
    best = max(((n.prefixlen, c) for n, c in networks if n.version == a.version and a in n),
               default=None)
    return best[1] if best else geo.UNKNOWN


def _networks(spark, folder):
    out = []
    for r in read_table(spark, folder, "country_ranges").collect():
        try:
            out.append((ipaddress.ip_network(r.network, strict=False), r.country))
        except (ValueError, TypeError):
            continue
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_addresses_match_python(spark, scale):
    folder = data_dir(scale)
    rows = geolocation.public_ips(spark, folder).collect()
    assert rows
    for r in rows:
        expected = python_public(r.src_ip) if r.src_ip is not None else None
        assert (r.valid, r.is_public) == (expected is not None, bool(expected)), r.src_ip


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_countries_match_python(spark, scale):
    folder = data_dir(scale)
    networks = _networks(spark, folder)
    got = geolocation.lookup_country(spark, folder).collect()
    assert got
    for r in got:
        expected = python_country(r.src_ip, networks) if r.src_ip is not None else geo.UNKNOWN
        assert r.country == expected, r.src_ip


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_geolocation_candidates_match_python(spark, scale):
    folder = data_dir(scale)
    attackers = read_table(spark, folder, "attackers").collect()
    expected = sorted(
        ((a.src_ip, a.last_seen) for a in attackers
         if (a.country is None or a.country in ("", "Unknown"))
         and a.src_ip is not None and python_public(a.src_ip)),
        key=lambda t: (-(t[1].timestamp()) if t[1] else float("inf"), t[0]))
    got = [(r.src_ip, r.last_seen) for r in geolocation.geo_candidates(spark, folder).collect()]
    assert got == expected
