"""Text normalisation and parsing expressions for listing fields.

All helpers return Spark ``Column`` expressions, so they run inside whole-stage
code generation (array lambdas are interpreted but stay in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as one regex class that Java and
# RE2 both read the same way: ASCII controls, information separators, space,
# next line, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A letter right after a character that is neither a letter nor a plain space.
# Text without one gets the Python-style title case from Spark's initcap, which
# starts words only after plain spaces.
LETTER_AFTER_OTHER = r"[^\pL ]\pL"

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no spaces, no 'nan' or 'inf'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Title-case pieces: a leading run of non-letters, or a letter run with the
# non-letters that follow it. Each piece starts a new word.
TITLE_PIECE_PATTERN = r"^\PL+|\pL+\PL*"

# Listing codes inside a link path, case-sensitive.
LISTING_ID_PATTERN = r"M[A-Z0-9]+"

# Public base URL the portal's relative links are resolved against.
DEFAULT_BASE_URL = "https://alquileres.example"

# Strings a CSV reader turns into missing values.
CSV_NULL_TEXTS = ["", "N/A"]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace of every Unicode kind."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def title_case(c: Column) -> Column:
    """Python-style title case: a letter right after a letter is lower-case, any
    other letter upper-case (``chicó-norte ii`` gives ``Chicó-Norte Ii``)."""
    pieces = F.regexp_extract_all(c, F.lit(TITLE_PIECE_PATTERN), 0)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    general = F.array_join(cased, "")
    return F.when(~c.rlike(LETTER_AFTER_OTHER), F.initcap(c)).when(c.isNotNull(), general)


def cut_zone_suffix(c: Column) -> Column:
    """Keep the text before the first run of two or more whitespace characters."""
    return F.when(c.isNotNull(), F.split(c, f"{WHITESPACE_CLASS}{{2,}}", 2).getItem(0))


def normalise_text(c: Column) -> Column:
    """Strip and title-case a display text."""
    return title_case(strip_ws(c))


def csv_null(c: Column) -> Column:
    """Read ``''`` and ``'N/A'`` as missing, as a CSV reader does."""
    for text in CSV_NULL_TEXTS:
        c = F.nullif(c, F.lit(text))
    return c


def parse_decimal(c: Column) -> Column:
    """A plain decimal text as a double; any other text is null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def truncate_to(c: Column, type_name: str) -> Column:
    """Truncate a double toward zero into an integral type; overflow is null."""
    return F.when(~F.isnan(c), c.try_cast(type_name))


def digits_price(c: Column) -> Column:
    """Join every ASCII digit of a printed price into a bigint; none or overflow give 0."""
    return F.coalesce(F.regexp_replace(c, "[^0-9]", "").try_cast("bigint"), F.lit(0).cast("bigint"))


def listing_id(href: Column) -> Column:
    """First listing code in a link path, or null."""
    return F.regexp_substr(href, F.lit(LISTING_ID_PATTERN))


def absolute_link(href: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """The portal base URL followed by the link path; null stays null."""
    return F.concat(F.lit(base_url), href)


def contains_ci(c: Column, word: str) -> Column:
    """Case-insensitive substring test; null text gives null."""
    return F.lower(c).contains(word.lower())


# The last path segment that is exactly NNNN-NN-NN: the greedy prefix makes the
# match end at the last such segment.
DATE_SEGMENT_PATTERN = r"^(?:.*/)?([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/.*)?\z"


def date_segment(path: Column) -> Column:
    """The last path segment that is exactly NNNN-NN-NN in digits, or null."""
    return F.nullif(F.regexp_extract(path, DATE_SEGMENT_PATTERN, 1), F.lit(""))


def parent_folder(path: Column) -> Column:
    """The path up to (not including) its last '/'; '' when there is none."""
    return F.regexp_extract(path, r"^(.*)/", 1)


def first_segment(path: Column) -> Column:
    return F.split(path, "/", 2).getItem(0)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
