"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() understands it: the Unicode
# White_Space property plus the four ASCII information separators 0x1C-0x1F.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_EDGE_SPACE = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# Status channels are named ingestion:<ingestion_id>:events.
_CHANNEL_PATTERN = r"(?s)^ingestion:(.*):events$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(text) -> Column:
    """Remove leading and trailing Unicode white space (tabs, line breaks, no-break spaces...)."""
    text = _col(text)
    # Most texts begin and end with a visible ASCII character, and there is nothing to look for.
    plain = F.ascii(text).between(33, 126) & F.ascii(F.substring(text, -1, 1)).between(33, 126)
    return F.when(plain, text).otherwise(F.regexp_replace(text, _EDGE_SPACE, ""))


def strip_to_null(text) -> Column:
    """Strip Unicode white space at both ends; an empty result becomes NULL. Case is kept."""
    return F.nullif(strip_unicode_space(text), F.lit(""))


def channel_ingestion_id(channel) -> Column:
    """The ingestion id inside a channel name ``ingestion:<id>:events``; NULL otherwise."""
    c = _col(channel)
    return F.when(c.rlike(_CHANNEL_PATTERN), F.regexp_extract(c, _CHANNEL_PATTERN, 1))
