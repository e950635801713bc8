"""URL authority extraction as a built-in Spark expression (no UDF).

The domain of a URL is its authority (the text after ``//`` up to the next
``/``, ``?``, ``#`` or the end), lower-cased, with every ``www.`` removed.
Ports and user info stay.  Values without ``//`` or blank values give ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading control/space characters, an optional scheme, then '//' and the authority.
AUTHORITY_PATTERN = r"^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def url_domain(c: Column | str) -> Column:
    """Domain of a URL column; '' for NULL, blank or scheme-less values."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, "[\t\r\n]", "")
    authority = F.regexp_extract(stripped, AUTHORITY_PATTERN, 1)
    return F.coalesce(F.replace(F.lower(authority), F.lit("www."), F.lit("")), F.lit(""))
