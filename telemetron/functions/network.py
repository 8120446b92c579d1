"""Address classification used to pick a process's ``instance`` label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
# fec0::/10: the first hextet, written with all four digits, is fec0..feff.
_IPV6_SITE_LOCAL = r"^(?i)fe[c-f][0-9a-f]:"


def is_site_local(address: Column | str) -> Column:
    """True for the site-local ranges 10/8, 172.16/12, 192.168/16 and fec0::/10.

    Loopback, link-local, public, carrier-grade and ``fd00::/8`` unique-local
    addresses are not site-local.  IPv6 text may be compressed and in any case.
    """
    a = F.col(address) if isinstance(address, str) else address
    octet = [F.regexp_extract(a, _IPV4, i).try_cast("int") for i in range(1, 5)]
    valid_v4 = a.rlike(_IPV4) & octet[0].between(0, 255) & octet[1].between(0, 255) \
        & octet[2].between(0, 255) & octet[3].between(0, 255)
    v4 = valid_v4 & (
        (octet[0] == 10)
        | ((octet[0] == 172) & octet[1].between(16, 31))
        | ((octet[0] == 192) & (octet[1] == 168))
    )
    v6 = a.contains(":") & a.rlike(_IPV6_SITE_LOCAL)
    return F.coalesce(v4 | v6, F.lit(False))
