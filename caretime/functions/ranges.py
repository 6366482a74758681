"""Parse range strings such as ``[2025-03-07 16:30:00+00:00,2025-03-09 09:00:00+00:00)``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    lit,
    raise_error,
    split,
    when,
)

# Characters trimmed from each bound. Inclusive and exclusive brackets are treated the same.
_PADDING = "[]() "
_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::\d{2})?)"


def parse_range_bounds(text: Column, strict: bool = False) -> tuple[Column, Column]:
    """Parse a range string into start and end timestamps, assuming UTC if no offset is given.

    A malformed bound becomes null. With ``strict``, it fails the job instead, unless the input
    itself is null.
    """
    parts = split(text, ",")
    start, end = (
        _parse_bound(btrim(get(parts, index), lit(_PADDING))) for index in (0, 1)
    )
    if not strict:
        return start, end
    error = when(text.isNotNull(), raise_error(concat(lit("Unreadable range: "), text)))
    return coalesce(start, error), coalesce(end, error)


def _parse_bound(bound: Column) -> Column:
    """Validate a bound's format and cast it to a timestamp with an explicit offset.

    A plain Spark cast would accept strings like ``2025`` and apply the session time zone.
    """
    with_offset = (
        when(bound.rlike(rf"{_DATE}{_TIME}{_OFFSET}\z"), bound)
        .when(bound.rlike(rf"{_DATE}{_TIME}\z"), concat(bound, lit("Z")))
        .when(bound.rlike(rf"{_DATE}\z"), concat(bound, lit(" 00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")
