"""IP address text as Spark column expressions.

Spark has no address type, so an address is validated with regular
expressions and turned into its bit string: 32 characters of '0'/'1' for
IPv4 and 128 for IPv6. A CIDR network a/p contains an address exactly when
the address's bits start with the first p bits of a, which makes both the
public-address rules and the country-range join plain string operations
that stay inside whole-stage code generation.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_DOTTED = _OCTET + r"(\." + _OCTET + r"){3}"
# Four decimal octets 0-255 without leading zeros, nothing around them.
IPV4_PATTERN = r"\A" + _DOTTED + r"\z"
_HEXTET = r"[0-9a-fA-F]{1,4}"
_FULL6 = r"\A" + _HEXTET + r"(:" + _HEXTET + r"){7}\z"
_GROUPS = "(" + _HEXTET + "(:" + _HEXTET + ")*)?"
_COMPRESSED6 = r"\A" + _GROUPS + "::" + _GROUPS + r"\z"

# Address blocks that are not public (private, loopback, link-local,
# multicast, reserved or unspecified) under Python 3.13.0's ipaddress rules.
IPV4_NOT_PUBLIC = [
    "0.0.0.0/8", "10.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.0.2.0/24", "192.168.0.0/16", "198.18.0.0/15",
    "198.51.100.0/24", "203.0.113.0/24", "224.0.0.0/4", "240.0.0.0/4",
]
# Addresses inside those blocks that are nevertheless public.
IPV4_PUBLIC_EXCEPTIONS = ["192.0.0.9/32", "192.0.0.10/32"]
# IPv6 is public only inside 2000::/3 or fec0::/10 ...
IPV6_PUBLIC_SPACE = ["2000::/3", "fec0::/10"]
# ... and outside these blocks of that space ...
IPV6_NOT_PUBLIC = ["2001::/23", "2001:db8::/32", "2002::/16"]
# ... except for these, which are public again.
IPV6_PUBLIC_EXCEPTIONS = ["2001:1::1/128", "2001:1::2/128", "2001:3::/32",
                          "2001:4:112::/48", "2001:20::/28", "2001:30::/28"]


def network_bits(cidr: str) -> str:
    """The leading prefix bits of a CIDR network given as text."""
    net = ipaddress.ip_network(cidr, strict=False)
    width = net.max_prefixlen
    bits = format(int(net.network_address), "0%db" % width)
    return bits[: net.prefixlen]


def _any_prefix(bits: Column, cidrs) -> Column:
    cond = F.lit(False)
    for cidr in cidrs:
        cond = cond | bits.startswith(network_bits(cidr))
    return cond


def is_ipv4(c: Column) -> Column:
    return F.coalesce(c.rlike(IPV4_PATTERN), F.lit(False))


def _octet_bits(c: Column, i: int) -> Column:
    return F.lpad(F.conv(F.split_part(c, F.lit("."), F.lit(i)), 10, 2), 8, "0")


def ipv4_bits(c: Column) -> Column:
    """32-character bit string of dotted IPv4 text (NULL when invalid)."""
    return F.when(is_ipv4(c), F.concat(*[_octet_bits(c, i) for i in range(1, 5)]))


def _split_scope(c: Column):
    """IPv6 text without its '%scope' suffix, and whether the suffix is well formed."""
    has_scope = F.instr(c, "%") > 0
    addr = F.when(has_scope, F.substring_index(c, "%", 1)).otherwise(c)
    scope = F.substring(c, F.instr(c, "%") + 1, 1 << 20)
    scope_ok = ~has_scope | ((F.length(scope) > 0) & (F.instr(scope, "%") == 0))
    return addr, scope_ok & (F.instr(c, "/") == 0)


def _v4_suffix_as_hextets(addr: Column) -> Column:
    """Replace a trailing dotted IPv4 part (after the last ':') by two hextets."""
    last = F.substring_index(addr, ":", -1)
    head = F.substring(addr, F.lit(1), F.length(addr) - F.length(last))

    def pair(i):
        hi = F.split_part(last, F.lit("."), F.lit(i)).cast("int")
        lo = F.split_part(last, F.lit("."), F.lit(i + 1)).cast("int")
        return F.lower(F.conv((hi * 256 + lo).cast("string"), 10, 16))

    converted = F.concat(head, pair(1), F.lit(":"), pair(3))
    return (F.when(F.instr(last, ".") == 0, addr)
            .when(is_ipv4(last) & (F.instr(addr, ":") > 0), converted))


def _colons(addr: Column) -> Column:
    return F.length(addr) - F.length(F.replace(addr, F.lit(":"), F.lit("")))


def _expanded_ipv6(addr: Column) -> Column:
    """Eight ':'-separated hextets of valid IPv6 text (scope removed), else NULL."""
    compressed = F.instr(addr, "::") > 0
    explicit = (_colons(addr) + 1 - F.lit(1)
                - addr.startswith("::").cast("int") - addr.endswith("::").cast("int"))
    filled = F.replace(addr, F.lit("::"),
                       F.concat(F.lit(":"), F.repeat(F.lit("0:"), F.lit(8) - explicit)))
    filled = F.regexp_replace(filled, r"^:|:$", "")
    valid_full = ~compressed & addr.rlike(_FULL6)
    valid_compressed = compressed & addr.rlike(_COMPRESSED6) & (explicit <= 7)
    return F.when(valid_full, addr).when(valid_compressed, filled)


def _bits_of_expanded(expanded: Column) -> Column:
    parts = [F.lpad(F.conv(F.split_part(expanded, F.lit(":"), F.lit(i)), 16, 2), 16, "0")
             for i in range(1, 9)]
    return F.when(expanded.isNotNull(), F.concat(*parts))


def with_address(df: DataFrame, col: str, family: str = "ip_family",
                 bits: str = "ip_bits") -> DataFrame:
    """Add the address family (4, 6 or NULL) and bit string of text column ``col``.

    The two columns come out of a one-element generator. Filters and
    projections above it then read the computed columns; otherwise the
    optimizer would inline the whole expansion into every predicate that
    mentions them.
    """
    c = F.col(col)
    addr, scope_ok = _split_scope(c)
    staged = df.withColumns({
        "_ip_v4": is_ipv4(c),
        "_ip_addr": F.when(scope_ok, _v4_suffix_as_hextets(addr)),
    })
    staged = staged.withColumn("_ip_full", _expanded_ipv6(F.col("_ip_addr")))
    fam = F.when(F.col("_ip_v4"), F.lit(4)).when(F.col("_ip_full").isNotNull(), F.lit(6))
    bit_string = F.when(F.col("_ip_v4"), ipv4_bits(c)).otherwise(
        _bits_of_expanded(F.col("_ip_full")))
    out = staged.select("*", F.inline(F.array(F.struct(fam.alias(family),
                                                       bit_string.alias(bits)))))
    return out.drop("_ip_v4", "_ip_addr", "_ip_full")


def public_from_bits(family: Column, bits: Column) -> Column:
    """Public-address rule applied to a family and bit string."""
    public4 = ~_any_prefix(bits, IPV4_NOT_PUBLIC) | _any_prefix(bits, IPV4_PUBLIC_EXCEPTIONS)
    public6 = _any_prefix(bits, IPV6_PUBLIC_SPACE) & (
        ~_any_prefix(bits, IPV6_NOT_PUBLIC) | _any_prefix(bits, IPV6_PUBLIC_EXCEPTIONS))
    return (F.when(family == 4, public4)
            .when(family == 6, public6)
            .otherwise(F.lit(False)))


def with_public_flag(df: DataFrame, col: str, valid: str = "valid",
                     public: str = "is_public") -> DataFrame:
    """Add whether ``col`` is address text and whether it is public."""
    staged = with_address(df, col, "_pf_family", "_pf_bits")
    return staged.withColumns({
        valid: F.col("_pf_family").isNotNull(),
        public: public_from_bits(F.col("_pf_family"), F.col("_pf_bits")),
    }).drop("_pf_family", "_pf_bits")


def with_network(df: DataFrame, col: str = "network") -> DataFrame:
    """Add family, prefix length and prefix bits of CIDR text ``col``."""
    staged = df.withColumns({
        "_net_addr": F.substring_index(F.col(col), "/", 1),
        "plen": F.substring_index(F.col(col), "/", -1).try_cast("int"),
    })
    staged = with_address(staged, "_net_addr", "family", "_net_bits")
    return staged.withColumn(
        "prefix", F.substring(F.col("_net_bits"), F.lit(1), F.col("plen"))
    ).drop("_net_addr", "_net_bits")
