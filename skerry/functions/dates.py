"""Date expressions that do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros

_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_DAY = timedelta(days=1) // _MICROSECOND


def utc_date(
    timestamp: Column | str, day_start_offset: timedelta = timedelta(0)
) -> Column:
    """Return a timestamp's UTC date, with days starting ``day_start_offset`` after midnight."""
    micros = unix_micros(timestamp) - day_start_offset // _MICROSECOND
    day_start_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(F.round(day_start_micros / _MICROS_PER_DAY).cast("int"))
