"""Address enrichment: public-address tests, country ranges, lookup results.

The country join avoids a range (nested-loop) join: a range a/p contains an
address exactly when the first p bits agree, so each distinct address is
expanded to its prefixes at the few prefix lengths the range table uses
and equi-joined on (family, length, prefix bits). The longest match wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions import ipaddr
from threatlake.schemas import COORD

UNKNOWN = "Unknown"
GEO_ATTRIBUTES = ("country", "country_code", "city", "latitude", "longitude",
                  "isp", "organization", "asn")


def public_ips(attackers: DataFrame) -> DataFrame:
    return ipaddr.with_public_flag(attackers.select("src_ip"), "src_ip")


def unresolved_country(c: Column) -> Column:
    return c.isNull() | (c == "") | (c == UNKNOWN)


def geo_candidates(attackers: DataFrame) -> DataFrame:
    """Public addresses still without a country, most recently seen first."""
    unresolved = attackers.filter(unresolved_country(F.col("country")))
    flagged = ipaddr.with_public_flag(unresolved.select("src_ip", "last_seen"), "src_ip")
    return (flagged.filter("is_public")
            .select("src_ip", "last_seen")
            .orderBy(F.col("last_seen").desc(), F.col("src_ip").asc()))


def _text_or_unknown(c: str) -> Column:
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(UNKNOWN))


def normalize_geo(lookups: DataFrame) -> DataFrame:
    """Successful lookup responses as clean geolocation rows, one per address.

    Empty or missing text becomes 'Unknown' (country code ''), 'The
    Netherlands' is spelled 'Netherlands', coordinates stay nullable.
    Duplicate responses collapse to one; among differing ones the least
    row is kept, so reruns agree.
    """
    country = _text_or_unknown("country")
    country = F.when(country == "The Netherlands", F.lit("Netherlands")).otherwise(country)
    rows = lookups.filter(F.col("status") == "success").select(
        F.col("query").alias("src_ip"),
        F.struct(
            country.alias("country"),
            F.coalesce(F.col("countryCode"), F.lit("")).alias("country_code"),
            _text_or_unknown("city").alias("city"),
            F.col("lat").cast(COORD).alias("latitude"),
            F.col("lon").cast(COORD).alias("longitude"),
            _text_or_unknown("isp").alias("isp"),
            _text_or_unknown("org").alias("organization"),
            _text_or_unknown("as").alias("asn"),
        ).alias("g"),
    )
    return rows.groupBy("src_ip").agg(F.min("g").alias("g")).select("src_ip", "g.*")


def newest_lookups(runs: DataFrame) -> DataFrame:
    """The newest successful response for each address, whole; later failures don't undo it.

    Repeated responses collapse to one. Among differing ones of the same second the
    greatest row is kept, so reruns agree.
    """
    rest = [c for c in runs.columns if c not in ("query", "fetched_at")]
    return runs.where(F.col("status") == "success").groupBy("query").agg(
        F.max(F.struct("fetched_at", *rest)).alias("newest")).select("query", "newest.*")


def prepare_ranges(country_ranges: DataFrame) -> DataFrame:
    """Ranges as (family, prefix length, prefix bits, country); bad networks dropped."""
    return ipaddr.with_network(country_ranges.select("network", "country")).select(
        "family", "plen", "prefix", "country",
    ).filter(F.col("family").isNotNull() & F.col("plen").isNotNull()
             & (F.col("plen") >= 0)
             & (F.col("plen") <= F.when(F.col("family") == 4, 32).otherwise(128)))


def with_country(addresses: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """``addresses`` (one row per ``src_ip``) with ``country``: the longest containing range, else 'Unknown'.

    IPv4 is matched against IPv4 ranges and IPv6 against IPv6. Invalid
    text (including surrounding white space) is 'Unknown'. The prefix
    lengths in use are a bounded set (at most 33 + 129), read once. The other
    columns go along, so what leads to ``addresses`` runs only once.
    """
    ranges = prepare_ranges(country_ranges)
    lengths = ranges.select("family", "plen").distinct().collect()

    def in_use(family):
        found = sorted({r.plen for r in lengths if r.family == family})
        return F.array(*[F.lit(v) for v in found]).cast("array<int>")

    columns = addresses.columns
    probes = ipaddr.with_address(addresses, "src_ip", "family", "bits").select(
        *columns, "family", "bits",
        F.explode_outer(F.when(F.col("family") == 4, in_use(4))
                        .when(F.col("family") == 6, in_use(6))).alias("plen"),
    ).withColumn("prefix", F.substring("bits", F.lit(1), F.col("plen")))
    matches = ranges.select("family", "plen", "prefix", F.struct("plen", "country").alias("match"))
    return probes.join(matches, ["family", "plen", "prefix"], "left").groupBy(*columns).agg(
        F.coalesce(F.max("match")["country"], F.lit(UNKNOWN)).alias("country"))


def lookup_country(ips: DataFrame, country_ranges: DataFrame, col: str = "src_ip") -> DataFrame:
    """Country of each distinct address, as ``with_country`` finds it."""
    return with_country(ips.select(F.col(col).alias("src_ip")).distinct(), country_ranges)


def upsert_geolocation(stored: DataFrame, normalized: DataFrame, as_of) -> DataFrame:
    """Insert or replace all eight attributes per address from lookups.

    The whole row is taken from the lookup, NULLs included; ``updated_at``
    becomes ``as_of`` when the address is new or any attribute differs
    (NULL equal to NULL), otherwise it stays.
    """
    from threatlake.functions.timefmt import ts_literal

    new = normalized.select("src_ip", *[F.col(a).alias("_n_" + a) for a in GEO_ATTRIBUTES],
                            F.lit(True).alias("_has_lookup"))
    joined = stored.withColumn("_stored", F.lit(True)).join(new, "src_ip", "full_outer")
    has_lookup = F.coalesce(F.col("_has_lookup"), F.lit(False))
    same = F.lit(True)
    for a in GEO_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col("_n_" + a))
    is_new = F.col("_stored").isNull()
    changed = is_new | ~same
    out = [F.when(has_lookup, F.col("_n_" + a)).otherwise(F.col(a)).alias(a) for a in GEO_ATTRIBUTES]
    updated = F.when(has_lookup & changed, ts_literal(as_of)).otherwise(F.col("updated_at"))
    return joined.select("src_ip", *out, updated.alias("updated_at"))


def apply_geolocation(attackers: DataFrame, normalized: DataFrame) -> DataFrame:
    """Copy country and ISP from lookups onto attackers with the same address."""
    geo = normalized.select("src_ip", F.col("country").alias("_g_country"),
                            F.col("isp").alias("_g_isp"), F.lit(True).alias("_hit"))
    joined = attackers.join(geo, "src_ip", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "src_ip",
        F.when(hit, F.col("_g_country")).otherwise(F.col("country")).alias("country"),
        F.when(hit, F.col("_g_isp")).otherwise(F.col("isp")).alias("isp"),
        "cluster_group", "risk_score", "first_seen", "last_seen",
    )


def resolved_candidates(attackers: DataFrame, normalized: DataFrame) -> DataFrame:
    """Lookups of addresses that are still candidates; failures stay candidates."""
    candidates = ipaddr.with_public_flag(
        attackers.filter(unresolved_country(F.col("country"))).select("src_ip"), "src_ip"
    ).filter("is_public").select("src_ip")
    return normalized.join(candidates, "src_ip", "left_semi")
