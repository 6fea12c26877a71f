"""Parsing of the mixed time formats found in charging-session exports.

Exports mix three renderings of an instant:

* ``Wed, 04 Jun 2025 15:02:11 GMT``   - UTC, with a weekday that is not checked;
* ``2025-06-04 15:02:11``              - UTC;
* ``2025-06-04T08:02:11-07:00``        - local time with its UTC offset.

Anything else (empty text, ``N/A``, impossible dates such as month 13 or
30 February) parses to null.  Each format is recognised by an anchored
regular expression and read with ``try_to_timestamp`` and an explicit
offset, so the result is the same instant whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatt.functions.expressions import col

RFC_GMT = r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) GMT$"
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def parse_export_time(text: str | Column) -> Column:
    """Parse one export time string to a UTC timestamp, or null."""
    s = col(text)
    rfc_body = F.regexp_extract(s, RFC_GMT, 1)
    return (
        F.when(s.rlike(RFC_GMT), F.try_to_timestamp(F.concat(rfc_body, F.lit(" +00:00")), F.lit("dd MMM yyyy HH:mm:ss XXX")))
        .when(s.rlike(PLAIN_UTC), F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))
        .when(s.rlike(ISO_OFFSET), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    )
