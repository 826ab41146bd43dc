"""Mail Date headers to epoch seconds, computed in the JVM without the session time zone.

Accepted: optional English weekday and comma, day, English month abbreviation,
a two- or four-digit year (two digits y mean 2000+y below 50, else 1900+y),
hh:mm with optional :ss, and a zone that is +hhmm, -hhmm or one of the
names below; one trailing comment in parentheses is ignored.  Anything else
gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"

# Offsets from UTC, in hours, of the named zones a Date header may carry.
ZONE_HOURS = {
    "UT": 0,
    "GMT": 0,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

DATE_PATTERN = (
    r"^[ \t]*(?:(?i:Mon|Tue|Wed|Thu|Fri|Sat|Sun)[ \t]*,[ \t]*)?"
    r"(\d{1,2})[ \t]+(?i)(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)(?-i)[ \t]+"
    r"(\d{4}|\d{2})[ \t]+(\d{1,2}):(\d{2})(?::(\d{2}))?[ \t]+"
    r"([+-]\d{4}|(?i:UT|GMT|EST|EDT|CST|CDT|MST|MDT|PST|PDT))"
    r"[ \t]*(?:\([^()]*\))?[ \t]*$"
)


def date_parts(date_hdr: Column) -> Column:
    """The seven fields of a Date value (day, month, year, hour, minute, second, zone), or null.

    One regex pass rewrites a matching value into its fields separated by
    spaces (an absent second is empty); split then yields the array.
    """
    fields = F.regexp_replace(date_hdr, DATE_PATTERN, "$1 $2 $3 $4 $5 $6 $7")
    return F.when(date_hdr.rlike(DATE_PATTERN), F.split(fields, " "))


def epoch_from_parts(parts: Column) -> Column:
    """Epoch seconds from :func:`date_parts`; null for impossible dates or a null input."""
    field = lambda i: F.get(parts, i)
    number = lambda i: F.nullif(field(i), F.lit("")).try_cast("int")
    month = ((F.instr(F.lit(MONTHS), F.upper(field(1))) + 2) / 3).cast("int")
    year_text = field(2)
    year_num = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year_num)
        .when(year_num < 50, year_num + 2000)
        .otherwise(year_num + 1900)
    )
    second = F.coalesce(number(5), F.lit(0))
    # Local wall-clock time as a zone-free timestamp; null for impossible dates
    # such as 30 February or hour 24.  Second 60 rolls into the next minute.
    local = F.try_make_timestamp_ntz(year, month, number(0), number(3), number(4), second)
    zone = F.upper(field(6))
    zone_minutes = F.substring(zone, 4, 2).try_cast("int")
    numeric_offset = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1) * (
        F.substring(zone, 2, 2).try_cast("int") * 3600 + zone_minutes * 60
    )
    named = F.lit(None).cast("int")
    for name, hours in ZONE_HOURS.items():
        named = F.when(zone == name, F.lit(hours * 3600)).otherwise(named)
    is_numeric = zone.startswith("+") | zone.startswith("-")
    offset = F.when(is_numeric, F.when(zone_minutes <= 59, numeric_offset)).otherwise(named)
    days = F.date_diff(local.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local) - offset


def epoch_seconds(date_hdr: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC of a Date value, offset applied, or null."""
    return epoch_from_parts(date_parts(date_hdr))
