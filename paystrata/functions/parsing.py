"""Parse raw strings into typed values. Invalid input returns null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.schemas import MONEY_TYPE

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_MANTISSA_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER_PATTERN = rf"\s*[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?\s*"
# Numbers that round to zero but that the cast rejects (0e50) or handles slowly (1e-20000000).
_ZERO_OR_UNDERFLOW_PATTERN = rf"\s*[+-]?(?:{_MANTISSA_PATTERN}[eE]-0*[1-9]\d{{4,}}|(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+)\s*"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_amount(text: Column) -> Column:
    """Parse a decimal to four places, allowing a sign, an exponent and surrounding whitespace."""
    return F.coalesce(
        F.when(matches_fully(text, _NUMBER_PATTERN), text.try_cast(MONEY_TYPE)),
        F.when(
            matches_fully(text, _ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(MONEY_TYPE)
        ),
    )


def parse_flag(text: Column) -> Column:
    """Parse true/t/yes/y/1 or false/f/no/n/0, ignoring case and surrounding whitespace."""
    fast_path = F.when(text == "True", True).when(text == "False", False)
    return fast_path.when(matches_fully(text, r"\s*\w+\s*"), text.try_cast("boolean"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp as UTC. It must be valid and match `TIMESTAMP_FORMAT` exactly."""
    is_well_formed = matches_fully(text, "(?!0000)" + TIMESTAMP_PATTERN)
    # Parsing a time zone for every row is slow, so skip it when the session is already in UTC.
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    utc_text = F.when(is_utc_session, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(is_well_formed, utc_text.try_cast("timestamp"))
