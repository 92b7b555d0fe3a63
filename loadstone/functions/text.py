"""Tokenization and whitespace normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstone.schema import ARRAY_SUFFIX, is_text_field

# A token is a maximal run of Unicode letters and numbers. Listing a-z first avoids most Unicode lookups.
TOKEN_PATTERN = r"[a-z\p{L}\p{N}]+"
ASCII_WHITE_SPACE = " \t\n\v\f\r"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    # The pattern skips single spaces, so most strings need almost no replacements.
    return F.regexp_replace(text, r"\s(?:\s++|(?<! ))", " ")


def substring_after(text: Column, separator: str) -> Column:
    """Return the substring after the first ``separator``, or null if there is none."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def tokens(text: Column | str) -> Column:
    """Return the tokens of the lowercased text, in order; null for null input."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def terms(field: str) -> Column:
    """Return a document's index terms for ``field``, including duplicates.

    These are the tokens of a text field, the elements of an array field, or otherwise the whole
    value as a string. The result is never null and contains no nulls.
    """
    if is_text_field(field):
        return tokens(F.coalesce(field, F.lit("")))
    if field.endswith(ARRAY_SUFFIX):
        return F.coalesce(F.array_compact(field), F.array())
    value = F.col(field).cast("string")
    return F.when(value.isNotNull(), F.array(value)).otherwise(F.array())
