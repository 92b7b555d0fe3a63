"""Parsing and percent-encoding of URLs and query strings."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstone.functions.text import strip

# Characters that servers log unescaped but that are unsafe in a URL.
UNSAFE_CHARACTERS = '<>"{}\\^~#|'

_HTTP_URL_PATTERN = r"^(https?://[A-Za-z0-9.-]+)(?::([0-9]{1,5}))?(?:\z|([/?][^#]*))"


def escape_unsafe(text: Column) -> Column:
    """Percent-encode unsafe characters, leaving existing escapes unchanged."""
    return reduce(
        lambda escaped, character: F.replace(
            escaped, F.lit(character), F.lit(f"%{ord(character):02X}")
        ),
        UNSAFE_CHARACTERS,
        text,
    )


def decode_leniently(text: Column) -> Column:
    """Decode ``+`` and ``%XX`` once; a ``%`` not followed by two hex digits is left unchanged."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def url_origin(url: Column) -> Column:
    """Return ``scheme://host:port``, with -1 for a missing port; null if ``url`` is not an HTTP(S) URL."""
    host, port = (
        F.regexp_extract(strip(url), _HTTP_URL_PATTERN, group) for group in (1, 2)
    )
    return F.when(
        host != "", F.concat(host, F.lit(":"), F.when(port != "", port).otherwise("-1"))
    )


def url_path(url: Column) -> Column:
    """Return the path and query, without the fragment; empty if ``url`` is not an HTTP(S) URL."""
    return F.regexp_extract(strip(url), _HTTP_URL_PATTERN, 3)
