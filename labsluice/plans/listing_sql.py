"""Reference SQL (DuckDB dialect) for the listing jobs (see plate_sql)."""

from labsluice.plans.plate_sql import PLATE_CTES, _meta

# Run clock of the reference SQL; equals labsluice.jobs.DEFAULT_RUN_TS.
RUN_TS = "TIMESTAMP '2022-01-01 06:00:00.123456'"


def archive_name_sql(name: str) -> str:
    stamp = f"strftime({RUN_TS}, '%Y%m%d_%H%M%S%f')"
    return (f"CASE WHEN starts_with({name}, 'arc') THEN {name} "
            f"WHEN contains({name}, '.') THEN 'arc_' || regexp_extract({name}, '^(.*)\\.[^.]*$', 1) "
            f"|| '_' || {stamp} || '.' || regexp_extract({name}, '\\.([^.]*)$', 1) "
            f"ELSE 'arc_' || {name} || '_' || {stamp} END")


SCAN_FOLDERS_SQL = """
SELECT f.file_id, f.path AS _file, d.folder_rank AS _dir_rank, f.modified_ts
FROM report_files f JOIN drop_folders d ON f.folder = d.folder
WHERE suffix(f.file_name, '.txt')"""

ROUTE_FILES_SQL = """
WITH f AS (SELECT f.* FROM report_files f JOIN drop_folders d ON f.folder = d.folder
           WHERE suffix(f.file_name, '.txt'))
SELECT file_id, path AS _file, 'plate' AS format FROM f WHERE contains(path, 'Evolis')
UNION ALL SELECT file_id, path, 'record' FROM f WHERE contains(path, 'PR4100')
UNION ALL SELECT file_id, path, 'unrouted' FROM f
  WHERE NOT contains(path, 'Evolis') AND NOT contains(path, 'PR4100')"""

UNROUTED_FILES_SQL = """
SELECT * FROM (
  SELECT f.file_id, f.path,
         CASE WHEN NOT suffix(f.file_name, '.txt') THEN 'suffix'
              WHEN NOT contains(f.path, 'Evolis') AND NOT contains(f.path, 'PR4100') THEN 'no_token'
              WHEN f.file_id NOT IN (SELECT file_id FROM report_lines) THEN 'no_lines' END AS problem
  FROM report_files f JOIN drop_folders d ON f.folder = d.folder)
WHERE problem IS NOT NULL"""

_DELIVERIES = """
  deliveries AS (
    SELECT f.file_id, f.path, f.file_name, f.modified_ts, d.kind, d.folder_rank AS _dir_rank
    FROM report_files f JOIN drop_folders d ON f.folder = d.folder
    UNION ALL
    SELECT f.doc_id, f.path, f.file_name, f.modified_ts, d.kind, d.folder_rank
    FROM form_files f JOIN drop_folders d ON f.folder = d.folder)"""

PENDING_FILES_SQL = f"""WITH {_DELIVERIES}
SELECT file_id, path, modified_ts, kind FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.path = d.path AND l.modified_ts = d.modified_ts)"""

ARCHIVE_LEDGER_UPDATE_SQL = f"""WITH {_DELIVERIES},
  consumable AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_ts DESC, file_id DESC) AS rn
      FROM deliveries
      WHERE (suffix(file_name, '.txt') AND (contains(path, 'Evolis') OR contains(path, 'PR4100')))
         OR suffix(file_name, '.pdf')) WHERE rn = 1)
SELECT CAST(1 AS BIGINT) AS run_id, path, modified_ts, {archive_name_sql('file_name')} AS archive_name,
       {RUN_TS} AS consumed_ts
FROM consumable c
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.path = c.path AND l.modified_ts = c.modified_ts)"""

ARCHIVE_NAMES_SQL = f"""
SELECT file_id, file_name, {archive_name_sql('file_name')} AS archive_name,
       strftime({RUN_TS}, '%Y%m%d_%H:%M:%S') AS log_stamp
FROM (SELECT file_id, file_name FROM report_files UNION ALL SELECT doc_id, file_name FROM form_files)"""

RESENT_FILES_SQL = """
WITH content AS (
  SELECT file_id, string_agg(CAST(line_no AS VARCHAR) || chr(31) || text, chr(30) ORDER BY line_no) AS c
  FROM (SELECT DISTINCT file_id, line_no, text FROM report_lines) GROUP BY file_id)
SELECT f.path, count(*) AS n_deliveries, min(f.modified_ts) AS first_ts, max(f.modified_ts) AS last_ts,
       count(DISTINCT coalesce(c.c, '')) AS n_versions
FROM report_files f LEFT JOIN content c USING (file_id)
GROUP BY f.path HAVING count(*) > 1"""

DUPLICATE_LINE_DELIVERIES_SQL = """
SELECT file_id, count(*) AS n_lines, count(DISTINCT line_no) AS n_distinct,
       count(*) - count(DISTINCT line_no) AS n_extra
FROM report_lines GROUP BY file_id HAVING count(*) > count(DISTINCT line_no)"""

INGEST_VOLUME_BY_DAY_SQL = """
WITH per_file AS (SELECT file_id, count(DISTINCT line_no) AS n FROM report_lines GROUP BY file_id)
SELECT f.folder, CAST(f.modified_ts AS DATE) AS day, count(*) AS n_files,
       coalesce(sum(f.size_bytes), 0) AS n_bytes, coalesce(sum(p.n), 0) AS n_lines
FROM report_files f LEFT JOIN per_file p USING (file_id)
GROUP BY f.folder, CAST(f.modified_ts AS DATE)"""

_date_v = _meta("DATE:", False)
_time_v = _meta("Time:", False)

LATE_FILE_ARRIVALS_SQL = f"""WITH {PLATE_CTES},
  meta AS (
    SELECT f.path AS _file, f.modified_ts,
           {_date_v} AS d, {_time_v} AS t
    FROM plate_files f LEFT JOIN plate_per_file p USING (file_id)),
  runs AS (
    SELECT _file, modified_ts,
           try_strptime(d || ' ' || t, '%m/%d/%Y %H:%M:%S') AS run_ts
    FROM meta WHERE try_strptime(d, '%m/%d/%Y') IS NOT NULL)
SELECT _file, run_ts, modified_ts,
       (epoch_us(modified_ts) - epoch_us(run_ts)) / 3.6e9 AS lag_hours
FROM runs WHERE run_ts IS NOT NULL AND (epoch_us(modified_ts) - epoch_us(run_ts)) / 3.6e9 > 48"""
