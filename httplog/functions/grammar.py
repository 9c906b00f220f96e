"""Column expressions for the Combined Log Format line grammar.

Every function here returns a Spark ``Column`` built from built-in
functions, so parsing stays inside whole-stage code generation and never
crosses into Python.

Grammar of an accepted line (matched from its start, tokens separated by
exactly one space, anything after the agent ignored, no backslash escapes)::

    client ident user [time] "METHOD target HTTP/x.y" status size "referrer" "agent"
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a line: the characters for which
# Python's ``str.isspace`` is true (ASCII controls 09-0D and 1C-1F, space,
# NEL, NBSP, the Unicode space separators, and line/paragraph separators).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The line grammar as one Java regular expression.  Groups, in order:
# client, time, method, target, protocol, status, size, referrer, agent.
LINE_PATTERN = (
    r'^(\S+) \S+ \S+ \[([^\]]+)\] "([A-Z]+) ([^ "]+) (HTTP/[\d.]+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"'
)

# Field name -> capture group in LINE_PATTERN.
FIELD_GROUPS = {
    "ip_address": 1,
    "timestamp": 2,
    "http_method": 3,
    "endpoint": 4,
    "protocol": 5,
    "status_code": 6,
    "response_size_bytes": 7,
    "referer": 8,
    "user_agent": 9,
}

RAW_FIELDS = list(FIELD_GROUPS)

# Apache time as logged: day, English month, year, time and a +hhmm offset.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"


def strip_line(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware), in one
    linear pass over each end."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when the line is null or has nothing but white space."""
    return F.coalesce(strip_line(col) == "", F.lit(True))


def matches_grammar(stripped: Column) -> Column:
    """True when a stripped line is accepted by the line grammar."""
    return stripped.rlike(LINE_PATTERN)


def raw_field(stripped: Column, name: str) -> Column:
    """One captured field as text; the empty string for a rejected line."""
    return F.regexp_extract(stripped, LINE_PATTERN, FIELD_GROUPS[name])


# Separator of the packed captures; it cannot occur in a field of a line that
# does not contain it.
_SEP = "\u0000"
_PACK = _SEP.join(f"${g}" for g in FIELD_GROUPS.values())


def captured_fields(stripped: Column) -> Column:
    """All nine captures of an accepted line as an array, from one regex pass.

    The match is rewritten into the captures joined by NUL and split again;
    a line that itself holds a NUL takes one extraction per field instead.
    """
    packed = F.split(F.regexp_replace(stripped, LINE_PATTERN + r"[\s\S]*", _PACK), _SEP, -1)
    exact = F.array(*[raw_field(stripped, n) for n in RAW_FIELDS])
    return F.when(stripped.contains(_SEP), exact).otherwise(packed)


def event_time(text: Column) -> Column:
    """Parse the logged time honouring its offset; NULL unless well formed."""
    return F.when(
        text.rlike(TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    )


def status_code(text: Column) -> Column:
    """Three-digit status text to an integer (``007`` is 7)."""
    return text.try_cast("int")


def response_size(text: Column) -> Column:
    """Size text to a 64-bit integer; ``-`` is 0, overflow is NULL."""
    return F.when(text == "-", F.lit(0).cast("bigint")).otherwise(
        text.try_cast("bigint")
    )


def endpoint_path(target: Column) -> Column:
    """The request target before its first ``?``; nothing is decoded."""
    return F.substring_index(target, "?", 1)


def decode_utf8(payload: Column) -> Column:
    """Bytes to text, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))
