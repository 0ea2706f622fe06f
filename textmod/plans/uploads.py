"""Jobs over uploaded comment files: read text and CSV uploads, and count
what each upload contributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmod.plans.sqlparts import trimmed_sql
from textmod.session import output_dir
from textmod.sources import uploads as U
from textmod.sources.tables import read_table
from textmod.sources.writers import write_table


def upload_lines(spark: SparkSession, base: str) -> DataFrame:
    return U.with_valid_lines(read_table(spark, base, "upload_lines"))


def read_comment_lines(spark: SparkSession, base: str) -> DataFrame:
    return U.read_comment_lines(upload_lines(spark, base))


_TRIM = trimmed_sql("line")

READ_COMMENT_LINES_SQL = f"""SELECT upload_id, line_no, {_TRIM} AS text FROM upload_lines
WHERE file_name LIKE '%.txt' AND {_TRIM} <> ''"""


def read_comment_csv(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """Text fields of the CSV uploads; uploads without a text column are stored
    as a small report next to the job's output."""
    comments, failed = U.read_comment_csv(upload_lines(spark, base), name)
    write_table(failed, output_dir(spark, "csv_failed_uploads"))
    return comments


# Field parsing per delimiter: a delimiter precedes every field of (delimiter || line).
_FIELD = {";": '[;]("(?:[^"]|"")*"|[^;]*)', ",": '[,]("(?:[^"]|"")*"|[^,]*)', "\t": '[\\t]("(?:[^"]|"")*"|[^\\t]*)'}


def _fields_sql(line: str, d: str) -> str:
    parts = " ".join(
        f"WHEN {d} = '{k}' THEN regexp_extract_all('{k}' || {line}, '{v}', 1)" if k != "\t"
        else f"WHEN {d} = chr(9) THEN regexp_extract_all(chr(9) || {line}, '{v}', 1)"
        for k, v in _FIELD.items())
    raw = f"(CASE {parts} ELSE [{line}] END)"
    unq = ("list_transform(" + raw + ", lambda f: CASE WHEN regexp_full_match(f, '\"(?:[^\"]|\"\")*\"') "
           "THEN replace(regexp_extract(f, '^\"([\\s\\S]*)\"$', 1), '\"\"', '\"') ELSE f END)")
    return unq


CSV_CTE = f"""
csv AS (SELECT * FROM upload_lines WHERE file_name LIKE '%.csv'),
hd AS (SELECT upload_id, arg_min(line, line_no) AS header, min(line_no) AS header_no, any_value(file_name) AS file_name
  FROM csv GROUP BY upload_id),
hdd AS (SELECT *, CASE WHEN contains(header, ';') THEN ';' WHEN contains(header, ',') THEN ','
  WHEN contains(header, chr(9)) THEN chr(9) END AS d FROM hd),
hcols AS (SELECT *, {_fields_sql('header', 'd')} AS columns FROM hdd),
rec AS (SELECT c.upload_id, c.line_no, {_fields_sql('c.line', 'h.d')} AS fields
  FROM csv c JOIN hcols h ON c.upload_id = h.upload_id AND c.line_no <> h.header_no),
cells AS (SELECT upload_id, u.pos - 1 AS pos, u.v FROM rec, LATERAL (SELECT unnest(generate_series(1, len(fields))) AS pos,
  unnest(fields) AS v) u WHERE u.v <> ''),
typed AS (SELECT upload_id, pos, bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AS all_int FROM cells GROUP BY upload_id, pos),
pick AS (SELECT h.upload_id, h.file_name, (SELECT min(pos) FROM typed t WHERE t.upload_id = h.upload_id AND NOT all_int
  AND t.pos < len(h.columns)) AS text_pos FROM hcols h),
csv_text AS (SELECT r.upload_id, r.line_no, r.fields[p.text_pos + 1] AS text FROM rec r JOIN pick p USING (upload_id)
  WHERE p.text_pos IS NOT NULL)"""

READ_COMMENT_CSV_SQL = f"""WITH {CSV_CTE}
SELECT upload_id, line_no, text FROM csv_text WHERE text IS NOT NULL AND text <> ''"""


def upload_census(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    return U.upload_census(upload_lines(spark, base), name)


UPLOAD_CENSUS_SQL = f"""WITH {CSV_CTE},
b AS (SELECT upload_id, any_value(file_name) AS file_name, count(*) AS lines,
  count(*) FILTER (WHERE {_TRIM} = '') AS blank_txt,
  count(*) FILTER (WHERE starts_with({_TRIM}, '===')) AS headers_txt,
  count(*) FILTER (WHERE starts_with({_TRIM}, 'Beklenen Sonuç')) AS expectations,
  count(*) FILTER (WHERE received_at > uploaded_at + INTERVAL 1 HOUR) AS late
  FROM upload_lines GROUP BY upload_id),
cc AS (SELECT upload_id, count(*) FILTER (WHERE text IS NOT NULL AND text <> '') AS comments_csv,
  count(*) FILTER (WHERE text = '') AS blank_csv FROM csv_text GROUP BY upload_id)
SELECT b.upload_id, b.file_name, b.lines,
  CASE WHEN lower(b.file_name) LIKE '%.csv' THEN coalesce(comments_csv, 0) ELSE lines - blank_txt - headers_txt - expectations END AS comments,
  CASE WHEN lower(b.file_name) LIKE '%.csv' THEN coalesce(blank_csv, 0) ELSE blank_txt END AS blank,
  CASE WHEN lower(b.file_name) LIKE '%.csv' THEN 1 ELSE headers_txt END AS headers,
  CASE WHEN lower(b.file_name) LIKE '%.csv' THEN 0 ELSE expectations END AS expectations,
  late
FROM b LEFT JOIN cc USING (upload_id)"""
