"""Column expressions for strings, URLs and arrays, each running in roughly linear time."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Unclosed elements match to the end of the input, which avoids rescanning the same text.
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^<>]*+>)|&#?\w{1,32};"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def extract_all_matches(text: Column, pattern: str) -> Column:
    """Return an array of all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` to any of ``/?#``; empty if absent."""
    return ascii_lower(F.regexp_extract(empty_if_null(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(empty_if_null(url), _URL_PATTERN, 2)


def strip_html(html: Column | str) -> Column:
    """Replace HTML tags, scripts, styles, comments and entities with spaces."""
    return F.regexp_replace(empty_if_null(html), _MARKUP_PATTERN, " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)
