"""Helpers for IP addresses, request paths, HTTP headers and trace context."""

from __future__ import annotations

from collections.abc import Iterable
from ipaddress import IPv4Network

from eventweir.functions.literals import quoted

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# W3C trace context: version, trace id, parent id and flags. Version ff and all-zero ids are forbidden.
_TRACEPARENT = (
    r"\A(?!ff)[0-9a-f]{2}-(?!0{32})[0-9a-f]{32}-(?!0{16})[0-9a-f]{16}-[0-9a-f]{2}\z"
)


def ipv4_to_long(address: str) -> str:
    """Convert a dotted IPv4 address to a BIGINT; null for IPv6, leading zeros or malformed input."""
    ip_long = " + ".join(
        f"bigint(split_part({address}, '.', {n + 1})) * {256 ** (3 - n)}"
        for n in range(4)
    )
    return rf"IF({address} RLIKE r'\A{_OCTET}(?:\.{_OCTET}){{3}}\z', {ip_long}, NULL)"


def in_networks(ip_long: str, networks: Iterable[str]) -> str:
    """Check whether an `ipv4_to_long` value is in any of the CIDR blocks; false if it is null."""
    blocks = map(IPv4Network, networks)
    predicate = " OR ".join(
        f"{ip_long} BETWEEN {int(block[0])} AND {int(block[-1])}" for block in blocks
    )
    return f"coalesce({predicate or 'false'}, false)"


def endpoint(path: str) -> str:
    """Strip the query string from a request path."""
    return f"substring_index({path}, '?', 1)"


def filter_entries_by_name(entries: str, name: str) -> str:
    """Filter a header or label list to entries that match `name` exactly."""
    return f"filter({entries}, entry -> entry.name = {quoted(name)})"


def first_entry(entries: str, name: str) -> str:
    """Return the first (name, value) entry matching `name`, or null."""
    return f"get({filter_entries_by_name(entries, name)}, 0)"


def is_traceparent(value: str) -> str:
    """Check whether a header value is a valid W3C traceparent."""
    return f"{value} RLIKE r'{_TRACEPARENT}'"
