"""Column expressions for Apache combined-format access-log lines.

Everything here maps Columns to Columns with built-in Spark SQL functions, so
the same expressions serve batch and streaming plans and stay inside
whole-stage code generation. The regular expressions run on the JVM with
java.util.regex semantics: ``\\d`` is ASCII digits only, ``\\S`` excludes the
six ASCII white-space characters and ``.`` stops at line terminators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combined-format line pattern: client IPv4 (optional), identity, user,
# [time], "request", status, bytes, "referer", "agent". It is matched
# unanchored (leftmost match wins) and quotes are never unescaped.
LINE_PATTERN = (
    r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" '
    r'(\d{3}) (\S+) "(.*?)" "(.*?)"'
)

# Names of the nine capture groups, in pattern order.
FIELD_NAMES = (
    "client_ip",
    "client_identity",
    "remote_user",
    "time_text",
    "request",
    "status",
    "bytes_sent",
    "referer",
    "user_agent",
)

# Three-letter English month names, as Apache writes them.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# None of the nine groups can hold a line feed: the digit groups cannot, \S
# excludes it and '.' stops at it. Joining the groups with it therefore gives
# a string that splits back into exactly nine parts.
_SEP = "\n"

# The leftmost match, with whatever precedes and follows it, rewritten as the
# nine groups joined by _SEP. The lazy prefix tries start positions in
# increasing order, exactly as an unanchored search does. The anchor keeps a
# line without a match from being searched again from each of its characters.
# One regex pass per line replaces nine separate extractions.
_REWRITE_PATTERN = r"\A(?s:.*?)" + LINE_PATTERN + "(?s:.*)"
_REWRITE_TEMPLATE = _SEP.join(f"${i}" for i in range(1, 10))


def line_parts(line: Column) -> Column:
    """The line rewritten around its leftmost match and split into parts.

    For a matched line these are the nine capture groups (an absent IPv4 group
    is an empty string). An unmatched line is left as it is, so its parts
    rejoin to the line itself; :func:`match_groups` tells the two apart.
    """
    rewritten = F.regexp_replace(line, F.lit(_REWRITE_PATTERN), F.lit(_REWRITE_TEMPLATE))
    return F.split(rewritten, _SEP, -1)


def match_groups(parts: Column, line: Column) -> Column:
    """The nine groups from :func:`line_parts`, or null when the line has no match.

    A matched line always changes under the rewrite (the match holds at least
    eight spaces and six quotes that become nine separators), so parts that
    rejoin to something other than the line mean a match.
    """
    return F.when(F.array_join(parts, _SEP) != line, parts)


def line_match_groups(line: Column) -> Column:
    """Array of the nine capture groups of ``line``, or null when it has no match."""
    return match_groups(line_parts(line), line)


def parsed_fields(groups: Column) -> dict[str, Column]:
    """The nine fields as text columns from :func:`line_match_groups` output.

    ``client_ip`` is null when the optional IPv4 group did not take part.
    Every field is null for an unmatched line.
    """
    cols = {name: F.get(groups, i) for i, name in enumerate(FIELD_NAMES)}
    # A plain CASE rather than nullif: nullif plans a shared sub-expression
    # with a fresh id, which keeps otherwise equal plans from being reused.
    cols["client_ip"] = F.when(cols["client_ip"] != F.lit(""), cols["client_ip"])
    return cols


def _digits(text: Column, pos, length) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def log_time(time_text: Column, month_names: bool = False) -> Column:
    """UTC instant of a bracketed log time such as ``[02/09/2019:23:46:23 +0200]``.

    The text must be exactly ``[dd/MM/yyyy:HH:mm:ss ±hhmm]`` with those digit
    counts; with ``month_names`` the month may also be ``Jan`` .. ``Dec``.
    Out-of-range calendar fields carry over as a lenient calendar does:
    ``31/06`` is 1 July, month 13 is January of the next year, hour 24 is
    midnight of the next day, day 00 is the last day of the previous month.
    An offset with hours above 23 or minutes above 59 gives null. The value is
    local time minus offset, in whole seconds.
    """
    month_alt = r"\d{2}|" + "|".join(MONTH_NAMES) if month_names else r"\d{2}"
    shape = rf"^\[\d{{2}}/(?:{month_alt})/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}} [+-]\d{{4}}\]$"
    # A named month is one character longer; later fields shift right by one.
    shift = F.when(F.length(time_text) == 28, F.lit(1)).otherwise(F.lit(0)) if month_names else F.lit(0)

    day = _digits(time_text, 2, 2)
    if month_names:
        month_text = F.substring(time_text, 5, 2 + shift)
        month = F.when(
            F.length(month_text) == 3,
            F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_text).cast("int"),
        ).otherwise(month_text.try_cast("int"))
    else:
        month = _digits(time_text, 5, 2)
    year = _digits(time_text, shift + 8, F.lit(4))
    hour = _digits(time_text, shift + 13, F.lit(2))
    minute = _digits(time_text, shift + 16, F.lit(2))
    second = _digits(time_text, shift + 19, F.lit(2))
    sign = F.when(F.substring(time_text, shift + 22, F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_hours = _digits(time_text, shift + 23, F.lit(2))
    off_minutes = _digits(time_text, shift + 25, F.lit(2))

    # First day of the (carried-over) month, then carried-over days.
    first_of_month = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    day_number = F.unix_date(F.date_add(first_of_month, day - 1)).cast("long")
    seconds = (
        day_number * 86400
        + hour * 3600
        + minute * 60
        + second
        - sign * (off_hours * 3600 + off_minutes * 60)
    )
    valid = time_text.rlike(shape) & (off_hours <= 23) & (off_minutes <= 59)
    return F.when(valid, F.timestamp_seconds(seconds))


def calendar_overflow(time_text: Column) -> Column:
    """True when a well-formed numeric log time has out-of-range calendar fields.

    Out of range means a day of 0 or beyond the month's length, a month of 0
    or over 12, an hour over 23, or a minute or second over 59. Null when the
    text is not ``[dd/MM/yyyy:HH:mm:ss ±hhmm]`` with a numeric month.
    """
    shape = r"^\[\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]$"
    day = _digits(time_text, 2, 2)
    month = _digits(time_text, 5, 2)
    year = _digits(time_text, 8, 4)
    hour = _digits(time_text, 13, 2)
    minute = _digits(time_text, 16, 2)
    second = _digits(time_text, 19, 2)
    month_ok = (month >= 1) & (month <= 12)
    month_len = F.dayofmonth(F.last_day(F.make_date(year, F.when(month_ok, month).otherwise(1), F.lit(1))))
    out_of_range = (
        ~month_ok
        | (day < 1)
        | (day > month_len)
        | (hour > 23)
        | (minute > 59)
        | (second > 59)
    )
    return F.when(time_text.rlike(shape), out_of_range)


def split_request(request: Column) -> Column:
    """Struct (method, uri, protocol) of a request, or null.

    The request is split at every single space and trailing empty parts are
    dropped; exactly three parts give the struct, empty inner parts kept
    (``"GET  /a"`` gives ``GET``, empty, ``/a``). Anything else is null.
    """
    # Spark's split keeps trailing empty strings; stripping trailing spaces
    # first drops them, as a split that discards trailing empties would.
    parts = F.split(F.regexp_replace(request, " +$", ""), " ", -1)
    # An all-space or empty request splits into nothing at all.
    n = F.when(F.regexp_replace(request, " +$", "") == "", F.lit(0)).otherwise(F.size(parts))
    return F.when(
        n == 3,
        F.struct(
            F.get(parts, 0).alias("method"),
            F.get(parts, 1).alias("uri"),
            F.get(parts, 2).alias("protocol"),
        ),
    )


def visitor_id(client_ip: Column, remote_user: Column, user_agent: Column, sep: str = "") -> Column:
    """Visitor id: the IPv4 address (the text ``null`` when absent), user and agent.

    With the default empty ``sep`` the parts are joined with no separator,
    so different triples can give the same id (``1.1.1.1`` + ``1a`` equals
    ``1.1.1.11`` + ``a``). A separator that cannot occur in the IPv4 part,
    such as one space, makes distinct triples give distinct ids.
    """
    ip_text = F.coalesce(client_ip, F.lit("null"))
    if sep:
        return F.concat_ws(sep, ip_text, remote_user, user_agent)
    return F.concat(ip_text, remote_user, user_agent)
