"""Column expressions that turn one access-log line into typed fields.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors and never leaves the JVM.

The accepted line format (Common Log Format, with anything allowed after
the size, so Combined Log Format lines are accepted too)::

    host ident user [datetime offset] "method path protocol" status bytes

* host, ident, user, method, path, protocol: one or more non-whitespace
  characters, each followed by exactly one space (or the closing quote);
* datetime: ASCII letters, digits, ``_``, ``:`` or ``/``;
* one whitespace character, then the UTC offset: a sign and four digits;
* status: three ASCII digits, read as an integer (``007`` is 7);
* bytes: one or more ASCII digits that fit a signed 64-bit integer.

Whitespace means space, tab, LF, VT, FF and CR, exactly the ``\\s`` class
of Java regular expressions, which Spark uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line format as a Java regular expression, one group per field.  The
# datetime and the offset are captured apart, with the whitespace character
# between them in a group of its own, so that every group but that one is
# free of whitespace.
LINE_PATTERN = (
    r"^(\S+) (\S+) (\S+) \[([\w:/]+)(\s)([+\-]\d{4})\] "
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+)'
)

# Rewrite a matching line into its ten whitespace-free fields joined by single
# spaces, followed by the whitespace character that separated datetime and
# offset.  ``(?s)`` lets the trailing ``.*`` swallow whatever follows the size,
# control characters included, so the whole line is replaced.
_REWRITE = "$1 $2 $3 $4 $6 $7 $8 $9 $10 $11 $5"

PARSED_FIELDS = ["host", "ident", "auth_user", "time_text", "tz", "method",
                 "path", "protocol", "status", "bytes"]


def rewrite_line(line: Column) -> Column:
    """The one regular-expression pass over a line.

    A matching line comes back as its ten whitespace-free fields joined by
    single spaces, followed by the whitespace character found before the
    offset; a line that does not match comes back unchanged.  The rewrite
    is strictly shorter than a matching line (brackets, quotes and any
    trailing text are dropped), so comparing lengths tells the two apart
    without a second match.  Bytes that are not UTF-8 become U+FFFD first,
    so both sides count them alike.
    """
    return F.regexp_replace(F.make_valid_utf8(line), F.lit("(?s)" + LINE_PATTERN + ".*"), F.lit(_REWRITE))


def split_rewrite(rewritten: Column, line: Column) -> Column:
    """Struct of the rewrite cut into its 11 parts and whether the line matched at all."""
    return F.struct(F.split(rewritten, " ", 11).alias("parts"),
                    (F.length(rewritten) < F.length(F.make_valid_utf8(line))).alias("matched"))


def fields_from_parts(split: Column) -> Column:
    """Struct of the ten parsed fields and ``is_valid`` from ``split_rewrite``'s result.

    A size beyond 2^63-1 makes the line invalid.  Invalid and null lines
    give null fields and ``is_valid = false``.
    """
    parts = split.getField("parts")
    size = parts.getItem(9).try_cast("bigint")
    valid = F.coalesce(split.getField("matched") & size.isNotNull(), F.lit(False))

    def field(i: int) -> Column:
        return F.when(valid, parts.getItem(i))

    return F.struct(
        field(0).alias("host"),
        field(1).alias("ident"),
        field(2).alias("auth_user"),
        F.when(valid, F.concat(parts.getItem(3), parts.getItem(10), parts.getItem(4))).alias("time_text"),
        field(4).alias("tz"),
        field(5).alias("method"),
        field(6).alias("path"),
        field(7).alias("protocol"),
        F.when(valid, parts.getItem(8).cast("int")).alias("status"),
        F.when(valid, size).alias("bytes"),
        valid.alias("is_valid"),
    )


def parse_line(line: Column) -> Column:
    """Parse a line column into a struct of the ten fields plus ``is_valid``.

    As one expression this repeats the rewrite for every field; on a
    DataFrame use ``logpulse.operators.requests.with_parsed``, which runs
    the regular expression once per row.
    """
    return fields_from_parts(split_rewrite(rewrite_line(line), line))


def zone_status_label(tz: Column, status: Column) -> Column:
    """The changelog label of a key: offset, a plus sign and the status, e.g. ``-0400+503``."""
    return F.concat(tz, F.lit("+"), status.cast("string"))


def resource(path: Column) -> Column:
    """The requested resource: the path up to, not including, its first ``?``."""
    return F.substring_index(path, "?", 1)


def section(res: Column) -> Column:
    """Text of a resource before its second ``/``, or all of it (``/shop/a.gif`` gives ``/shop``)."""
    return F.substring_index(res, "/", 2)


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as written."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only, leaving every other character as written."""
    return F.translate(c, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


# Combined Log Format suffix right after the size: a space, then the quoted
# referrer, a space and the quoted user agent, neither containing a quote.
_SUFFIX_PATTERN = r'^(?s)' + LINE_PATTERN[1:] + r' ("[^"]*" "[^"]*")'


def referrer_agent(line: Column) -> Column:
    """Struct of ``referrer`` and ``agent`` from a Combined-format line, both null otherwise.

    The pattern is applied once: the suffix as a whole is cut at its quotes.
    """
    parts = F.split(F.regexp_extract(line, _SUFFIX_PATTERN, 12), '"')
    return F.struct(F.get(parts, F.lit(1)).alias("referrer"), F.get(parts, F.lit(3)).alias("agent"))


def referrer_site(referrer: Column) -> Column:
    """Host part of a referrer URL: after ``://`` up to the next ``/``, ``?`` or ``:``, lower-cased."""
    site = F.regexp_extract(referrer, r"://([^/?:]*)", 1)
    return F.when(referrer.contains("://"), F.lower(site))


def referring_page(referrer: Column, site: str) -> Column:
    """The page of ``site`` that a referrer names, up to its first ``?``; null for other sites."""
    page = F.substring_index(F.substring(referrer, len(site) + 1, 1 << 30), "?", 1)
    return F.when(referrer.startswith(site), F.when(page == "", F.lit("/")).otherwise(page))
