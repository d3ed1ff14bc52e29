"""IPv4 dotted-quad text to its unsigned 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four parts of one to three ASCII digits each.
_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_to_number(ip: Column | str) -> Column:
    """``a.b.c.d`` as ``a*2^24 + b*2^16 + c*2^8 + d``, a bigint.

    Null unless the text is exactly four dot-separated parts of 1-3 digits with
    values 0-255: IPv6, three parts, ``256``, letters, ``-`` and empty text all
    give null instead of failing the job. The octets are taken with
    ``substring_index`` (a byte scan, no array) and cast only inside the branch
    that runs after the shape check has passed, so the casts cannot fail and
    need no ``try_cast``.
    """
    col = F.col(ip) if isinstance(ip, str) else ip
    octets = [F.substring_index(F.substring_index(col, ".", i + 1), ".", -1).cast("bigint") for i in range(4)]
    in_range = (octets[0] <= 255) & (octets[1] <= 255) & (octets[2] <= 255) & (octets[3] <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(col.rlike(_DOTTED_QUAD), F.when(in_range, number))
