"""String cleaning for ids and names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, when

# Unicode whitespace, plus the four information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value in source data. Case-sensitive.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; `trim` only removes U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def normalise_name(name: Column) -> Column:
    """Strip and lower-case a track or artist name."""
    return lower(strip(name))


def null_if_token(text: Column) -> Column:
    """Replace a null token with null."""
    return when(~text.isin(*NULL_TOKENS), text)
