"""Licence plate normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.text import ColumnOrName, extract_group, clean

MAX_PLATE_CHARS = 8
# A standard plate contains at most two spaces in addition to its alphanumeric characters.
MAX_PLATE_LENGTH = MAX_PLATE_CHARS + 2


def plate_key(plate: ColumnOrName) -> Column:
    """Normalize a plate into a join key that ignores case and spaces."""
    return F.replace(F.upper(clean(plate)), F.lit(" "), F.lit(""))


def standard_plate(plate: ColumnOrName) -> Column:
    """Format ``b1234abc`` as ``B 1234 ABC`` (one letter, 1-4 digits, 0-3 letters). Return null if invalid."""
    alphanumeric = F.substring(
        F.upper(F.regexp_replace(plate, "[^A-Za-z0-9]+", "")), 1, MAX_PLATE_CHARS
    )
    valid_plate = extract_group(alphanumeric, r"^[A-Z][0-9]{1,4}[A-Z]{0,3}\z", 0)
    return F.rtrim(F.regexp_replace(valid_plate, "[0-9]+", " $0 "))
