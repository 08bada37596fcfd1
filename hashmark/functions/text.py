"""Column expressions for parsing numbers, dates and betting terms from strings.

Spark's casts are lenient: they accept ``12D``, ``NaN`` and padding. Values are therefore validated against a regex
before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMERICAN_ODDS_PATTERN = r"\A[+-]?[0-9]{1,9}\z"


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``+3`` or ``-3.5`` as a double, returning null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def clean_line(text: Column) -> Column:
    """Strip ``Over`` and ``Under`` from a prop line string."""
    return F.replace(F.replace(text, F.lit("Over ")), F.lit("Under "))


def clean_odds(text: Column) -> Column:
    """Normalize the Unicode minus sign to ASCII in an American odds string."""
    return F.translate(text, "\N{MINUS SIGN}", "-")


def parse_line(text: Column) -> Column:
    """Parse a prop line such as ``Over 650.5`` as a double, returning null if invalid."""
    return parse_decimal(clean_line(text))


def parse_odds(text: Column) -> Column:
    """Parse American odds as an integer, returning null if invalid."""
    odds = clean_odds(text)
    return F.when(odds.rlike(_AMERICAN_ODDS_PATTERN), odds.try_cast("int"))


def stat_from_url(url: Column) -> Column:
    """Extract the stat name from a betting page's last URL parameter, replacing hyphens with underscores."""
    return F.translate(F.substring_index(url, "=", -1), "-", "_")
