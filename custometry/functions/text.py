"""String helpers for normalizing names and numbers into match keys, and for parsing file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATED_FILE_NAME_PATTERN = r"_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def name_key(name: Column | str) -> Column:
    """Trim and uppercase a name for matching. Accents and internal spaces are preserved."""
    return F.upper(F.trim(name))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def normalize_registration_number(number: Column | str) -> Column:
    """Strip surrounding spaces and leading zeros from a registration number. Returns null if the result is empty."""
    return null_if_empty(F.ltrim(F.trim(number), F.lit("0")))


def extract_file_date(
    file_name: Column | str, pattern: str = DATED_FILE_NAME_PATTERN
) -> Column:
    """Parse an ISO date from a file name using the first capture group. Returns null if missing or invalid."""
    return F.regexp_extract(file_name, pattern, 1).try_cast("date")
