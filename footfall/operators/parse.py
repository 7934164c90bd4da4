"""Log-line parsing operators over DataFrames of raw lines.

All of them are narrow (no shuffle) except :func:`dedup_positions`, so a
parse runs as one pipelined stage next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.logline import (
    FIELD_NAMES,
    calendar_overflow,
    line_parts,
    log_time,
    match_groups,
    parsed_fields,
    split_request,
    visitor_id,
)

# The nine record columns, in order, with the time as an instant.
RECORD_COLUMNS = ("client_ip", "client_identity", "remote_user", "log_time", "request",
                  "status", "bytes_sent", "referer", "user_agent")

# Parse outcomes of a line, from worst to best.
OUTCOMES = ("null_line", "no_match", "no_time", "no_ip", "ok")


def with_fields(lines: DataFrame, line_col: str = "line", month_names: bool = False) -> DataFrame:
    """Adds ``parsed`` and the nine text fields (``time_text`` raw) plus ``log_time``.

    ``parsed`` is false for a null line or a line without a match; the fields
    are then null.
    """
    line = F.col(line_col)
    # The regex runs once per line, inside a one-element explode, and the
    # fields become columns of their own through a one-element inline.
    # Predicates on parsed fields (for example a log time that must be set)
    # are then pushed only as far as these columns, instead of being rewritten
    # into expressions that repeat the regex and the field extraction for
    # every reference.
    df = lines.select("*", F.explode(F.array(line_parts(line))).alias("_parts"))
    df = df.withColumn("_parsed", F.coalesce(match_groups(F.col("_parts"), line).isNotNull(), F.lit(False)))
    fields = parsed_fields(F.when(F.col("_parsed"), F.col("_parts")))
    record = F.struct(F.col("_parsed").alias("parsed"), *[fields[name].alias(name) for name in FIELD_NAMES])
    df = df.select(*[F.col(c) for c in lines.columns], F.inline(F.array(record)))
    return df.withColumn("log_time", log_time(F.col("time_text"), month_names))


def drop_null_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.where(F.col(line_col).isNotNull())


def drop_unparsed(records: DataFrame) -> DataFrame:
    """Silently keeps only the rows of :func:`with_fields` output whose line parsed."""
    return records.where(F.col("parsed"))


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                     month_names: bool = False) -> DataFrame:
    """Lines that parse, as ``keep`` columns then the nine record fields; others are dropped."""
    df = drop_unparsed(with_fields(lines, line_col, month_names))
    return df.select(*keep, *RECORD_COLUMNS)


def parse_access_log_or_blank(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                              month_names: bool = False) -> DataFrame:
    """Every non-null line: parsed ones as fields, others as eight empty strings and a null time."""
    df = with_fields(drop_null_lines(lines, line_col), line_col, month_names)
    blank = F.lit("")
    cols = []
    for name in RECORD_COLUMNS:
        if name == "log_time":
            cols.append(F.col(name))
        elif name == "client_ip":
            cols.append(F.when(F.col("parsed"), F.col(name)).otherwise(blank).alias(name))
        else:
            cols.append(F.coalesce(F.col(name), blank).alias(name))
    return df.select(*keep, *cols, "parsed")


def with_outcome(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``outcome``: null_line, no_match, no_time (no log time, month names
    accepted), no_ip (no IPv4 group) or ok."""
    df = with_fields(lines, line_col, month_names=True)
    outcome = (F.when(F.col(line_col).isNull(), F.lit("null_line"))
               .when(~F.col("parsed"), F.lit("no_match"))
               .when(F.col("log_time").isNull(), F.lit("no_time"))
               .when(F.col("client_ip").isNull(), F.lit("no_ip"))
               .otherwise(F.lit("ok")))
    return df.withColumn("outcome", outcome)


def quarantine_reason(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``reason``: ``null_line``, ``no_match`` or null for a line that parses."""
    df = lines.select("*", F.explode(F.array(line_parts(F.col(line_col)))).alias("_parts"))
    reason = (F.when(F.col(line_col).isNull(), F.lit("null_line"))
              .when(match_groups(F.col("_parts"), F.col(line_col)).isNull(), F.lit("no_match")))
    return df.withColumn("reason", reason).drop("_parts")


def parse_failure_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per outcome in :data:`OUTCOMES` with its number of lines, zeros included.

    A single global aggregate of conditional counts (combined map-side), then
    unpivoted, so every outcome appears even when no line has it.
    """
    df = with_outcome(lines, line_col)
    sums = df.agg(*[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES])
    stack = "stack({}, {}) as (outcome, lines)".format(
        len(OUTCOMES), ", ".join(f"'{o}', `{o}`" for o in OUTCOMES))
    return sums.selectExpr(stack).select("outcome", F.col("lines").cast("long"))


def dedup_positions(lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no): chunks shipped twice hold the same line.

    A hash aggregate with map-side combining, so duplicates collapse before
    the shuffle.
    """
    return lines.dropDuplicates(["log_file", "line_no"])


def with_visitor_id(records: DataFrame, sep: str = "") -> DataFrame:
    return records.withColumn(
        "visitor_id", visitor_id(F.col("client_ip"), F.col("remote_user"), F.col("user_agent"), sep))


def visits_by_log_time(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Visits ``(ts, visitor_id)`` of the lines that parse, timed by their log time.

    Month names are accepted; lines without a usable time are dropped.
    """
    records = with_fields(drop_null_lines(lines, line_col), line_col, month_names=True)
    records = records.where(F.col("parsed") & F.col("log_time").isNotNull())
    return with_visitor_id(records).select(F.col("log_time").alias("ts"), "visitor_id")


def with_request_parts(records: DataFrame) -> DataFrame:
    parts = split_request(F.col("request"))
    return records.select("*", parts.getField("method").alias("method"), parts.getField("uri").alias("uri"),
                          parts.getField("protocol").alias("protocol"))


def rollover_times(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed lines whose numeric log time has out-of-range fields that were carried over.

    Only times with a valid offset qualify (they are the ones that get an
    instant). Columns: log_file, line_no, time_text, log_time.
    """
    df = with_fields(lines, line_col)
    return (df.where(F.col("parsed") & calendar_overflow(F.col("time_text")) & F.col("log_time").isNotNull())
            .select("log_file", "line_no", "time_text", "log_time"))


def visitor_id_collisions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Visitor ids produced by two or more distinct (IPv4, user, agent) triples.

    An absent IPv4 counts as one value. ``lines`` counts matching rows with the
    id, repeats included. The distinct count is planned as a two-level
    aggregate, so a very frequent id is combined map-side rather than funnelled
    into one task.
    """
    df = with_fields(lines, line_col).where(F.col("parsed"))
    df = with_visitor_id(df)
    triple = F.struct("client_ip", "remote_user", "user_agent")
    return (df.groupBy("visitor_id")
            .agg(F.count_distinct(triple).alias("triples"), F.count(F.lit(1)).alias("lines"))
            .where(F.col("triples") >= 2))
