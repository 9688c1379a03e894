"""Editor identity helpers: address detection and salted masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_H16 = r"[0-9A-Fa-f]{1,4}"
_LS32 = rf"({_H16}:{_H16}|{_IPV4})"


def _ipv6_pattern() -> str:
    """IPv6 text forms of RFC 4291 section 2.2, built by rule."""
    forms = [
        rf"({_H16}:){{6}}{_LS32}",
        rf"::({_H16}:){{5}}{_LS32}",
        rf"({_H16})?::({_H16}:){{4}}{_LS32}",
    ]
    # Forms with k leading groups before "::" and 3-k groups (then ls32) after.
    for lead, tail in ((1, 3), (2, 2), (3, 1)):
        forms.append(rf"(({_H16}:){{0,{lead}}}{_H16})?::({_H16}:){{{tail}}}{_LS32}")
    forms.append(rf"(({_H16}:){{0,4}}{_H16})?::{_LS32}")
    forms.append(rf"(({_H16}:){{0,5}}{_H16})?::{_H16}")
    forms.append(rf"(({_H16}:){{0,6}}{_H16})?::")
    return "|".join(f"({f})" for f in forms)


IPV4_PATTERN = rf"^{_IPV4}\z"
IPV6_PATTERN = rf"^({_ipv6_pattern()})\z"


def is_address(user_name: Column) -> Column:
    """True when a user name is dotted IPv4 or valid IPv6 text."""
    return F.coalesce(
        user_name.rlike(IPV4_PATTERN) | user_name.rlike(IPV6_PATTERN), F.lit(False)
    )


def salted_hash(value: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` + ``value``."""
    return F.sha2(F.encode(F.concat(F.lit(salt), value), "UTF-8"), 256)
