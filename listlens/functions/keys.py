"""Join keys derived from raw text: normalised e-mail addresses and article URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\r\x0b\x0c"


def stripped(col) -> Column:
    """Text without white space at either end."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def email_key(col) -> Column:
    """Address with surrounding white space removed, lower-cased."""
    return F.lower(stripped(col))


def is_blank(col) -> Column:
    """NULL, or nothing but white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (stripped(c) == "")


def url_key(col) -> Column:
    """Key that matches a placement's link to its article.

    Cut at the first '?', strip '/' from both ends, lower-case, then drop an
    http(s) scheme and, only after a scheme, a 'www.' prefix.  A '#fragment'
    before any '?' stays.  NULL stays NULL and '' stays ''.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring_index(c, "?", 1)
    return F.regexp_replace(F.lower(F.btrim(head, F.lit("/"))), r"^https?://(www\.)?", "")
