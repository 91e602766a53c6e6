"""Front-gateway access log lines: validation, typed request records and quarantine.

A line is well-formed when, after dropping one trailing CR, it reads exactly::

    <ts> <node> <ip> u=<user> "<method> <url> <proto>" <status> <bytes> <lat>ms "<agent>"

with single spaces, ``ts`` a valid UTC instant written ``yyyy-MM-ddTHH:mm:ss.SSSZ``, ``ip`` four
dot-separated decimal numbers, ``user`` digits or ``-``, node/method/url/proto non-empty without
spaces or double quotes, status/bytes/lat digits, and an agent without double quotes. Numbers
that overflow their column type make the line malformed, so every input row lands in exactly one
of the two outputs.

Validation is one regular expression plus a cast of the fixed-width timestamp; the fields are
then cut out with a single ``split`` (all fields before the agent are free of spaces once the
line has matched), which is cheaper than one regular-expression extraction per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


INT_MAX = 2**31 - 1
BIGINT_MAX = 2**63 - 1


def digits_at_most(limit: int) -> str:
    """Regular expression for ASCII digit strings (leading zeros allowed) whose value is <= limit.

    Built from the digits of ``limit``: any shorter number, or a number of the same length that
    is smaller at the first position where it differs, or ``limit`` itself.
    """
    text = str(limit)
    n = len(text)
    choices = [f"[0-9]{{1,{n - 1}}}"] if n > 1 else []
    for i, ch in enumerate(text):
        low = 1 if i == 0 and n > 1 else 0
        high = int(ch) - 1
        if high < low:
            continue
        digit = str(low) if high == low else f"[{low}-{high}]"
        rest = f"[0-9]{{{n - i - 1}}}" if n - i - 1 else ""
        choices.append(text[:i] + digit + rest)
    choices.append(text)
    return "0*(?:" + "|".join(choices) + ")"


# The whole line, anchored at both ends. Numeric fields admit only values that fit their column
# type, so a match guarantees the casts below succeed.
LINE_LAYOUT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"  # ts
    r" [^ \"]+"  # node
    r" [0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"  # ip
    + f" u=(?:{digits_at_most(BIGINT_MAX)}|-)"  # user
    + r" \"[^ \"]+ [^ \"]+ [^ \"]+\""  # "method url proto"
    + f" {digits_at_most(INT_MAX)}"  # status
    + f" {digits_at_most(BIGINT_MAX)}"  # bytes
    + f" {digits_at_most(BIGINT_MAX)}ms"  # latency
    + r" \"[^\"]*\"\z"  # "agent"
)

RECORD_COLUMNS = [
    "line_id",
    "event_time",
    "node",
    "client_ip",
    "user_id",
    "method",
    "url",
    "status",
    "bytes",
    "latency_ms",
    "agent",
    "received_at",
]


def without_final_cr(c: Column) -> Column:
    """The text with one trailing carriage return removed, if it has one."""
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - F.lit(1))).otherwise(c)


def _timestamp(body: Column) -> Column:
    """The instant at the start of a matching line, or null when it names no valid instant.

    The layout has already fixed the text to ``yyyy-MM-ddTHH:mm:ss.SSSZ``, so a plain cast
    parses it; the trailing ``Z`` makes the result independent of the session time zone, and an
    impossible date or time (Feb 30, hour 24) gives null. This is several times cheaper than a
    pattern-driven parse.
    """
    return F.substr(body, F.lit(1), F.lit(24)).try_cast("timestamp")


def _well_formed(body: Column) -> Column:
    return body.rlike(LINE_LAYOUT) & _timestamp(body).isNotNull()


def _fields(body: Column, pieces: Column) -> dict[str, Column]:
    """Request fields of a well-formed line body, cut from its pieces split at spaces."""

    def part(i: int) -> Column:
        return F.get(pieces, i)  # null instead of an error when a line has fewer pieces

    user = F.substr(part(3), F.lit(3), F.length(part(3)) - F.lit(2))
    return {
        "event_time": _timestamp(body),
        "node_in_line": part(1),
        "client_ip": part(2),
        "user_id": F.when(user != F.lit("-"), user.try_cast("bigint")),
        "method": F.substr(part(4), F.lit(2), F.length(part(4))),
        "url": part(5),
        "status": part(7).try_cast("int"),
        "bytes": part(8).try_cast("bigint"),
        "latency_ms": F.left(part(9), F.length(part(9)) - F.lit(2)).try_cast("bigint"),
        "agent": F.substr(part(10), F.lit(2), F.length(part(10)) - F.lit(2)),
    }


def with_request_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed request fields and a boolean ``well_formed`` to every row of ``df``.

    Fields are null on malformed rows. The line is matched once and split once per row.
    """
    staged = df.withColumn("_body", without_final_cr(F.col(line)))
    staged = staged.withColumn("well_formed", F.coalesce(_well_formed(F.col("_body")), F.lit(False)))
    staged = staged.withColumn("_pieces", F.when(F.col("well_formed"), F.split(F.col("_body"), " ", 11)))
    fields = _fields(F.col("_body"), F.col("_pieces"))
    parsed = staged.select(
        *df.columns, *[F.when(F.col("well_formed"), e).alias(n) for n, e in fields.items()], "well_formed"
    )
    return parsed


def requests(df: DataFrame, line: str = "line") -> DataFrame:
    """Well-formed rows only, as typed request records (``node`` is the node named in the line).

    The filter is the layout match plus a fixed-width timestamp check; fields are cut out only
    for the rows that pass it.
    """
    matching = df.withColumn("_body", without_final_cr(F.col(line))).where(_well_formed(F.col("_body")))
    matching = matching.withColumn("_pieces", F.split(F.col("_body"), " ", 11))
    kept = [c for c in df.columns if c != "node"]
    fields = _fields(F.col("_body"), F.col("_pieces"))
    parsed = matching.select(*kept, *[e.alias(n) for n, e in fields.items()])
    return parsed.withColumnRenamed("node_in_line", "node")


def path_of(url: Column) -> Column:
    """The url up to, not including, the first '?' (the whole url when there is none)."""
    return F.substring_index(url, "?", 1)


def search_term(url: Column) -> Column:
    """Value of the first ``q=`` parameter of the url's query string, as stored.

    The parameter must start right after the url's first '?' or after a later '&'; the value
    runs to the next '&' or the end. Null when there is no such parameter; '' is a value.
    """
    params = F.concat(F.lit("&"), F.substr(url, F.instr(url, "?") + F.lit(1), F.length(url)))
    start = F.instr(params, "&q=")
    value = F.substring_index(F.substr(params, start + F.lit(3), F.length(params)), "&", 1)
    return F.when((F.instr(url, "?") > 0) & (start > 0), value)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
