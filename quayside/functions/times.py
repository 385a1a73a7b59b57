"""TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from quayside.functions.sql import literal, matches

_DIGIT_GROUPS = r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{6})"


def parse_compact_timestamp(text: str, fraction_digits: int = 0) -> str:
    """Parse `yyyyMMddHHmmss` followed by up to `fraction_digits` digits. Invalid timestamps yield null."""
    is_well_formed = matches(text, rf"^(?!0000)\d{{14,{14 + fraction_digits}}}\z")
    formatted = f"regexp_replace(rpad({text}, 20, '0'), {literal(_DIGIT_GROUPS)}, '$1-$2-$3 $4:$5:$6.$7')"
    return f"CASE WHEN {is_well_formed} THEN try_cast({formatted} AS TIMESTAMP_NTZ) END"


def parse_source_timestamp(text: str) -> str:
    """Parse a change record's timestamp field, ignoring anything after the microseconds."""
    return parse_compact_timestamp(f"left({text}, 20)", fraction_digits=6)


def truncate_to_seconds(timestamp: str) -> str:
    """Truncate a date or timestamp to whole seconds."""
    timestamp_ntz = f"CAST({timestamp} AS TIMESTAMP_NTZ)"
    return f"({timestamp_ntz} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp_ntz}) % 1))"


def time_of_day(timestamp: str) -> str:
    """Format a timestamp as `HH:mm:ss`, without fractional seconds."""
    return f"left(substring_index(CAST({timestamp} AS STRING), ' ', -1), 8)"


def to_utc(timestamp: str) -> str:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND)"
