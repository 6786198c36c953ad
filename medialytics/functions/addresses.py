"""Column expressions for IPv4 addresses, domain names and URLs."""

from ipaddress import IPv4Network

from pyspark.sql import Column
from pyspark.sql import functions as F

from medialytics.functions.text import normalize_text, null_if_empty

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def ipv4_to_long(address: Column) -> Column:
    """Convert a dotted quad to a long. Return null for invalid input, including leading zeros, spaces and ports."""
    octets = F.split(address, r"\.")
    ip_long = sum(
        F.get(octets, i).try_cast("bigint") * 256 ** (3 - i) for i in range(4)
    )
    return F.when(address.rlike(_IPV4), ip_long)


def in_network(ip_long: Column, cidr: str) -> Column:
    """Check whether a numeric IPv4 address is in a subnet, given as ``192.168.0.0/16`` or ``192.168.``."""
    if cidr.endswith("."):
        num_octets = cidr.count(".")
        cidr = f"{cidr}{'.'.join('0' * (4 - num_octets))}/{8 * num_octets}"
    network = IPv4Network(cidr)
    return ip_long.between(int(network.network_address), int(network.broadcast_address))


def network_prefix(ip_long: Column, prefix_length: Column) -> Column:
    """Return the first ``prefix_length`` bits of a numeric IPv4 address."""
    return F.call_function("shiftright", ip_long, 32 - prefix_length)


def strip_trailing_dot(domain: Column) -> Column:
    """Remove one trailing dot from a domain name."""
    return F.regexp_replace(domain, r"\.\z", "")


def normalize_domain(domain: Column | str) -> Column:
    """Lowercase and trim a domain name, then remove one trailing dot."""
    return strip_trailing_dot(normalize_text(domain))


def url_host(url: Column) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info, port or trailing dot; null for other input."""
    authority = F.regexp_extract(url, r"\Ahttps?://([^/?#]*)", 1)
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[^:\]]*+\z", "")
    return null_if_empty(F.lower(strip_trailing_dot(host)))
