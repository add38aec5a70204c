"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

Each statement runs over views named after the landed tables.
"""

from pulsewire.functions.keywords import stop_words

# Headline records of poll_lines: non-blank lines, JSON objects parsed with the
# four-field schema, ts as ISO-8601 text with an offset.
RECORDS_CTE = r"""
WITH raw AS (
  SELECT batch_file, line_no, written_at, line,
         CASE WHEN json_valid(line) THEN line ELSE 'null' END AS valid
  FROM poll_lines
  WHERE NOT regexp_matches(line, '^\s*$')
), lines AS (
  SELECT *, json_type(valid) = 'OBJECT' AS is_obj FROM raw
), objs AS (
  SELECT *, CASE WHEN is_obj THEN valid ELSE '{}' END AS j FROM lines
), records AS (
  SELECT batch_file, line_no, written_at, line, NOT is_obj AS unparsed,
         j->>'$.source' AS source, j->>'$.title' AS title, j->>'$.url' AS url,
         j->>'$.ts' AS ts_text,
         CASE WHEN regexp_matches(j->>'$.ts',
              '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)$')
              THEN try_cast(replace(j->>'$.ts', ' ', 'T') AS TIMESTAMPTZ) END AS ts
  FROM objs
)"""

STOP_LIST_SQL = ", ".join(f"'{w}'" for w in stop_words())

# Keywords of each record: runs of 3+ letters a-z of the lower-cased title,
# with the run index, minus the stop list.
WORDS_CTE = RECORDS_CTE + r""", runs AS (
  SELECT batch_file, line_no, written_at, source, ts, title,
         regexp_extract_all(lower(title), '[a-z]{3,}') AS arr
  FROM records WHERE title IS NOT NULL
), exploded AS (
  SELECT batch_file, line_no, written_at, source, ts, title,
         unnest(arr) AS word, generate_subscripts(arr, 1) - 1 AS pos
  FROM runs
), words AS (
  SELECT * FROM exploded WHERE word NOT IN (""" + STOP_LIST_SQL + r""")
)"""
