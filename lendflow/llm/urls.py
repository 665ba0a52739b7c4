"""Parts of URLs as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The host is what follows the first ``://``, the path what follows the host.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """The host with A-Z lower-cased; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """The path up to the query or fragment; empty for NULL and for text without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)
