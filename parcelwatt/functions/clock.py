"""Date and time arithmetic on local timestamps, independent of the session time zone.

In Spark, constructing or subtracting timestamps costs ten times as much as extracting their fields.
Large tables are therefore grouped by the integer keys below, which are converted back to timestamps
only after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Years are aligned to a single leap year for comparison, so that 29 February stays valid.
REFERENCE_YEAR = 1904
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_of_year(ts: str) -> Column:
    """Encode the month, day, hour and minute as the integer MMDDhhmm."""
    return expr(
        f"month({ts}) * 1000000 + day({ts}) * 10000 + hour({ts}) * 100 + minute({ts})"
    )


def from_time_of_year(time_key: str, year: int = REFERENCE_YEAR) -> Column:
    """Convert a ``time_of_year`` value to a timestamp in ``year``."""
    fields = ", ".join(
        f"int({time_key} DIV {100**power} % 100)" for power in (3, 2, 1, 0)
    )
    return expr(f"make_timestamp_ntz({year}, {fields}, 0)")


def to_epoch_minutes(ts: str) -> Column:
    """Return the number of whole wall-clock minutes since 1970-01-01 00:00."""
    return expr(f"unix_date(date({ts})) * 1440L + hour({ts}) * 60 + minute({ts})")


def from_epoch_minutes(minutes: str) -> Column:
    return expr(f"{EPOCH} + {minutes} * INTERVAL 1 MINUTE")


def slot_number(ts: str, hours: int) -> Column:
    """Return the index of the ``hours``-hour time slot containing ``ts``, counted from the epoch."""
    if 24 % hours:
        raise ValueError(f"A day cannot be cut into slots of {hours} hours")
    return expr(f"unix_date(date({ts})) * {24 // hours}L + hour({ts}) DIV {hours}")


def micros_into_slot(ts: str, hours: int) -> Column:
    """Return the offset of ``ts`` from the start of its time slot, in microseconds."""
    minutes = f"(hour({ts}) % {hours} * 60 + minute({ts}))"
    return expr(
        f"{minutes} * 60000000L + bigint(rint(double(extract(SECOND FROM {ts})) * 1e6))"
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is malformed or invalid."""
    well_formed = text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))
