"""Jobs that maintain the counts table (``visit_counts``) from emitted counts.

The table holds one row per scope; the jobs only ever update rows whose
scope matches exactly and never insert. The emitted updates can be many, so
they are reduced per scope (map-side combined) before meeting the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import counts as C
from footfall.operators import windows as W
from footfall.plans.logs import access_lines, log_visits
from footfall.plans.visitors import DEFAULT_AS_OF
from footfall.scopes import SCOPES
from footfall.session import materialize
from footfall.sources import tables

# --- Reference SQL -----------------------------------------------------------
# Rows affected per emitted update, as an update-only sink would report them.
ROWS_AFFECTED_SQL = """SELECT u.update_id,
       CASE WHEN u.scope IS NULL OR u.unq_count IS NULL THEN 0
            ELSE (SELECT count(*) FROM visit_counts c WHERE c.scope = u.scope) END::INTEGER AS rows_affected
FROM count_updates u"""

# The counts table after applying every usable update; ``last_update_date``
# of changed rows is the applying time, so it is left out of the comparison.
APPLIED_COUNTS_SQL = """WITH w AS (
  SELECT scope, arg_max(unq_count, (window_end, emitted_at, update_id)) AS new_count, max(window_end) AS new_end
  FROM count_updates WHERE scope IS NOT NULL AND unq_count IS NOT NULL GROUP BY scope)
SELECT c.id, c.scope, coalesce(w.new_count, c.unq_count) AS unq_count,
       CASE WHEN w.scope IS NULL THEN c.last_update_date::TIMESTAMP END AS last_update_date,
       w.new_end::TIMESTAMP AS window_end
FROM visit_counts c LEFT JOIN w ON c.scope = w.scope"""


COUNTS_HISTORY_SQL = """WITH u AS (
  SELECT scope, emitted_at, max(window_end) AS window_end, arg_max(unq_count, (window_end, update_id)) AS unq_count
  FROM count_updates WHERE scope IS NOT NULL AND unq_count IS NOT NULL GROUP BY scope, emitted_at),
b AS (SELECT *, max(window_end) OVER (PARTITION BY scope ORDER BY emitted_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM u),
s AS (SELECT *, lead(emitted_at) OVER (PARTITION BY scope ORDER BY emitted_at) AS shown_until
      FROM b WHERE high IS NULL OR window_end >= high)
SELECT c.id, c.scope, s.unq_count, s.window_end::TIMESTAMP AS window_end, s.emitted_at::TIMESTAMP AS shown_from,
       s.shown_until::TIMESTAMP AS shown_until
FROM visit_counts c JOIN s ON c.scope = s.scope
UNION ALL
SELECT c.id, c.scope, c.unq_count, NULL, NULL, (SELECT min(emitted_at) FROM u WHERE u.scope = c.scope)::TIMESTAMP
FROM visit_counts c"""


# --- Jobs --------------------------------------------------------------------

def visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_visit_counts(spark, tables.table_path(tables_dir, "visit_counts"))


def count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_count_updates(spark, tables.table_path(tables_dir, "count_updates"))


def counts_table_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the scopes that an older installation's counts table lacks, and writes the result as a new table."""
    old = tables.read_visit_counts(spark, tables.table_path(tables_dir, "old_visit_counts"))
    return materialize(C.seed_missing_scopes(old), "seeded-counts")


def counts_table_update(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """The counts table after applying all emitted updates (newest tick per scope wins).

    Columns: id, scope, unq_count, last_update_date, window_end.
    """
    return C.apply_counts(visit_counts(spark, tables_dir), count_updates(spark, tables_dir), now).select(*C.COUNTS_COLUMNS)


def counts_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count that each row of the counts table ever showed, and from when until when."""
    return C.counts_history(visit_counts(spark, tables_dir), count_updates(spark, tables_dir))


def counts_update_rows_affected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emitted update, the number of table rows an update-only sink would change."""
    return C.rows_affected(visit_counts(spark, tables_dir), count_updates(spark, tables_dir))


def logs_to_visitor_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           now: Column | None = None) -> DataFrame:
    """Batch job from raw log lines to the counts table as of an instant.

    Visits are timed by their parsed log time; each scope is counted at its
    latest tick at or before ``as_of`` and applied to the matching rows of the
    counts table; rows of other scopes keep their values.
    """
    latest = W.latest_counts(log_visits(access_lines(spark, tables_dir)), as_of, SCOPES, materialize=True)
    updates = C.counts_as_updates(latest, F.timestamp_seconds(F.lit(W.epoch_seconds(as_of))))
    return C.apply_counts(visit_counts(spark, tables_dir), updates, now).select(*C.COUNTS_COLUMNS)
