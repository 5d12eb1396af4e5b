"""URL components used to group documents. Both functions return null if the URL is null or has no host."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = (
    r"(?i)^\s*[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?"  # scheme and userinfo
    r"(?:www\.)?(\[[^\]]+\]|[^/?#:\s]+?)\.?(?::\d*)?"  # host and port
    r"(?:/([^/?#]*)/|[/?#\s]|$)"  # first path directory
)


def url_host(url: Column) -> Column:
    """Extract the lowercase host, without the port or a leading ``www.``."""
    return F.when(
        url.rlike(_URL_PATTERN), F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    )


def url_section(url: Column) -> Column:
    """Extract the first directory of the path, or an empty string for a top-level page."""
    return F.when(url.rlike(_URL_PATTERN), F.regexp_extract(url, _URL_PATTERN, 2))
