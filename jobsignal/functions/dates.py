"""Date parsing for the scraped ``first_seen`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a posting date; anything else (malformed, impossible dates) becomes null.
DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def parse_posting_date(c: Column) -> Column:
    """Strictly parse a calendar date or date-time; invalid text gives null instead of failing.

    ``try_to_timestamp`` keeps the job running under ANSI mode when a value such as
    ``2024-02-30`` or ``soon`` appears.
    """
    return F.coalesce(
        F.try_to_timestamp(c, F.lit(DATE_TIME_FORMAT)),
        F.try_to_timestamp(c, F.lit(DATE_FORMAT)),
    )
