"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, btrim, lit, size, sort_array, when

# The characters with the Unicode White_Space property, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip all Unicode whitespace from both ends; the built-in ``trim`` strips only spaces."""
    return btrim(text, lit(WHITESPACE))


def joined_in_order(texts: Column) -> Column:
    """Sort a string array by code point, join it with spaces and trim. Returns null for an empty array."""
    return when(size(texts) > 0, trim_whitespace(array_join(sort_array(texts), " ")))
