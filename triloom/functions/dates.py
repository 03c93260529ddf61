"""Parse manually entered dates. Invalid Gregorian dates and dates before year 1 become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations in calendar order, at four-character offsets.
MONTH_NAMES = "Jan-Feb-Mar-Apr-May-Jun-Jul-Aug-Sep-Oct-Nov-Dec"

_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def dashed_date(text: Column) -> Column:
    """Parse a date like ``1999-05-10`` or ``1999-5-10``, with no leading or trailing characters."""
    return F.when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def iso_date(text: Column) -> Column:
    """Parse a strict, zero-padded ``YYYY-MM-DD`` date."""
    return F.when(F.length(text) == 10, dashed_date(text))


def month_number(fragment: Column) -> Column:
    """Return the number of the first month whose abbreviation contains ``fragment``.

    For example, ``Ma`` matches March. The fragment must not contain a dash.
    """
    position = F.position(fragment, F.lit(MONTH_NAMES))
    return F.when(position > 0, F.ceil(position / 4))


def repaired_date(text: Column) -> Column:
    """Parse a date formatted like ``1999-05-10``, ``May-10-1999`` or ``05/10/1999``."""
    dash_parts = F.split(text, "-")
    slash_parts = F.split(text, "/")

    def format_ymd(parts: Column, month: Column) -> Column:
        return F.concat(F.get(parts, 2), F.lit("-"), month, F.lit("-"), F.get(parts, 1))

    parsed_month = month_number(F.get(dash_parts, 0)).cast("string")
    return F.when(
        F.size(dash_parts) == 3,
        F.coalesce(
            dashed_date(text), dashed_date(format_ymd(dash_parts, parsed_month))
        ),
    ).otherwise(dashed_date(format_ymd(slash_parts, F.get(slash_parts, 0))))
