"""IP address typing with built-in Spark expressions.

Spark has no IP type, so addresses are validated with regular expressions
and array functions and mapped to a 128-bit key written as 32 lower-case
hex digits.  IPv4 ``a.b.c.d`` maps to ``::ffff:a.b.c.d``, so the text order
of the key is numeric order across both families and an IPv4 CIDR block of
length ``n`` is the mapped block of length ``96 + n``.

Validity follows the usual text forms: IPv4 is four dot-separated decimal
parts 0-255 without leading zeros; IPv6 is hex groups of one to four digits
with at most one ``::`` and an optional dotted IPv4 tail, case-free, without
zone, prefix or white space.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
# An IPv6 text ending in a dotted IPv4 tail: the head keeps its final colon.
_V6_WITH_V4_TAIL = rf"^(.*:)({_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET})\z"
_H = "[0-9a-f]{1,4}"
# Lower-case IPv6 in hex groups only (an IPv4 tail already rewritten as two
# groups): eight groups, or fewer with exactly one "::".
IPV6_HEX_PATTERN = (
    "^("
    rf"({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:((:{_H}){{1,7}}|:)"
    r")\z"
)
V4_MAPPED_PREFIX = "00000000000000000000ffff"


def _octets_hex(dotted: Column) -> Column:
    """``a.b.c.d`` (already validated) to 8 lower-case hex digits."""
    parts = F.split(dotted, r"\.")
    return F.lower(
        F.concat(*[F.lpad(F.conv(parts.getItem(i), 10, 16), 2, "0") for i in range(4)])
    )


def is_ipv4(col: Column) -> Column:
    return F.coalesce(col.rlike(IPV4_PATTERN), F.lit(False))


def _hex_body(col: Column) -> Column:
    """Lower-cased IPv6 text with a dotted IPv4 tail rewritten as two hex
    groups; NULL when a dot appears anywhere else."""
    s = F.lower(col)
    tail_hex = F.regexp_replace(
        _octets_hex(F.regexp_extract(s, _V6_WITH_V4_TAIL, 2)), "^(.{4})(.{4})$", "$1:$2"
    )
    return F.when(~s.contains("."), s).when(
        s.rlike(_V6_WITH_V4_TAIL), F.concat(F.regexp_extract(s, _V6_WITH_V4_TAIL, 1), tail_hex)
    )


def _is_hex_ipv6(body: Column) -> Column:
    return F.coalesce(body.rlike(IPV6_HEX_PATTERN), F.lit(False))


def _expand_hex_ipv6(body: Column) -> Column:
    """A valid hex-only IPv6 text to 32 hex digits: "::" becomes the missing
    zero groups, each group is left-padded to four digits."""
    groups = F.size(F.regexp_extract_all(body, F.lit("[0-9a-f]+"), 0))
    filler = F.concat(F.lit(":"), F.repeat(F.lit("0:"), F.lit(8) - groups))
    full = F.regexp_replace(F.replace(body, F.lit("::"), filler), "^:|:$", "")
    padded = F.regexp_replace(F.concat(F.lit(":"), full), ":", ":000")
    return F.regexp_replace(padded, ":0*([0-9a-f]{4})(?=:|$)", "$1")


def is_ipv6(col: Column) -> Column:
    return _is_hex_ipv6(_hex_body(col))


def is_ip(col: Column) -> Column:
    """True for a valid IPv4 or IPv6 text; False for NULL or anything else."""
    return is_ipv4(col) | is_ipv6(col)


def ip_version(col: Column) -> Column:
    """4 for IPv4 text, 6 for IPv6 text (mapped forms included), else NULL."""
    return F.when(is_ipv4(col), F.lit(4)).when(is_ipv6(col), F.lit(6))


def ip_key(col: Column) -> Column:
    """128-bit address as 32 lower-case hex digits; NULL when not an IP."""
    body = _hex_body(col)
    return F.when(is_ipv4(col), F.concat(F.lit(V4_MAPPED_PREFIX), _octets_hex(col))).when(
        _is_hex_ipv6(body), _expand_hex_ipv6(body)
    )


def cidr_key_range(cidr: str) -> tuple[str, str]:
    """First and last key of a CIDR block, in the ``ip_key`` encoding."""
    net = ipaddress.ip_network(cidr.strip(), strict=False)
    if net.version == 4:
        net = ipaddress.IPv6Network(
            (int(ipaddress.IPv6Address("::ffff:0:0")) + int(net.network_address), 96 + net.prefixlen)
        )
    lo = int(net.network_address)
    hi = lo + net.num_addresses - 1
    return f"{lo:032x}", f"{hi:032x}"


def in_subnets(key: Column, cidrs: list[str]) -> Column:
    """True when an ``ip_key`` lies in any of the CIDR blocks."""
    if not cidrs:
        return F.lit(False)
    cond = None
    for lo, hi in (cidr_key_range(c) for c in cidrs):
        term = key.between(F.lit(lo), F.lit(hi))
        cond = term if cond is None else cond | term
    return F.coalesce(cond, F.lit(False))


def _ipv4_number(col: Column) -> Column:
    """A valid dotted IPv4 text as its 32-bit number."""
    parts = F.split(col, r"\.")
    return (
        parts.getItem(0).try_cast("bigint") * 16777216
        + parts.getItem(1).try_cast("bigint") * 65536
        + parts.getItem(2).try_cast("bigint") * 256
        + parts.getItem(3).try_cast("bigint")
    )


def address_in_subnets(col: Column, cidrs: list[str]) -> Column:
    """True when an address text lies in any of the CIDR blocks.

    Same result as ``in_subnets(ip_key(col), cidrs)``, but dotted IPv4 text
    is compared as a 32-bit number against the IPv4 blocks, and the IPv6
    path runs only for texts holding a colon.
    """
    if not cidrs:
        return F.lit(False)
    # IPv4 ranges to test dotted text against: the IPv4 blocks, plus the part
    # of each IPv6 block that overlaps the IPv4-mapped space ::ffff:0:0/96.
    mapped_lo = int(ipaddress.IPv6Address("::ffff:0:0"))
    mapped_hi = mapped_lo + 2**32 - 1
    v4_ranges = []
    for c in cidrs:
        net = ipaddress.ip_network(c.strip(), strict=False)
        if net.version == 4:
            v4_ranges.append((int(net.network_address), int(net.broadcast_address)))
        else:
            lo, hi = max(int(net.network_address), mapped_lo), min(int(net.broadcast_address), mapped_hi)
            if lo <= hi:
                v4_ranges.append((lo - mapped_lo, hi - mapped_lo))
    num = _ipv4_number(col)
    v4_cond = F.lit(False)
    for lo, hi in v4_ranges:
        v4_cond = v4_cond | num.between(F.lit(lo), F.lit(hi))
    return (
        F.when(col.contains(":"), in_subnets(ip_key(col), cidrs))
        .when(is_ipv4(col), v4_cond)
        .otherwise(F.lit(False))
    )


def address_order(col: Column) -> list[Column]:
    """Sort key expressions (ascending) that put valid addresses first,
    numerically, then the rest in binary text order."""
    key = ip_key(col)
    return [key.isNull(), key, col]
