"""Reference SQL (DuckDB dialect) for the streaming jobs (see plate_sql).

A stream consumes every delivery (not only the latest per path) whose
(path, modified_ts) is not in the input ledger, and computes each
delivery's rows on their own; the final rows are those of the batch jobs
over that delivery set.
"""

from labsluice.plans.forms_sql import form_ctes
from labsluice.plans.plate_sql import plate_ctes
from labsluice.plans.records_sql import record_ctes


def _unconsumed_text(token: str) -> str:
    return f"""
    SELECT f.*, d.folder_rank AS _dir_rank
    FROM report_files f JOIN drop_folders d ON f.folder = d.folder
    WHERE suffix(f.file_name, '.txt') AND contains(f.path, '{token}')
      AND NOT EXISTS (SELECT 1 FROM ingest_ledger l
                      WHERE l.path = f.path AND l.modified_ts = f.modified_ts)"""


_UNCONSUMED_FORMS = """
    SELECT f.*, d.folder_rank AS _dir_rank, d.site
    FROM form_files f JOIN drop_folders d ON f.folder = d.folder
    WHERE suffix(f.file_name, '.pdf')
      AND NOT EXISTS (SELECT 1 FROM ingest_ledger l
                      WHERE l.path = f.path AND l.modified_ts = f.modified_ts)"""

PLATE_REPORT_STREAM_SQL = f"""WITH {plate_ctes(_unconsumed_text('Evolis'))}
SELECT * FROM plate_load"""

RECORD_BLOCKS_STREAM_SQL = f"""WITH {record_ctes(_unconsumed_text('PR4100'))}
SELECT * FROM record_load"""

ENROLLMENT_FORMS_STREAM_SQL = f"""WITH {form_ctes(_UNCONSUMED_FORMS)}
SELECT * EXCLUDE (_dir_rank) FROM form_load"""

STREAM_RESULTS_PER_HOUR_SQL = f"""WITH {record_ctes(_unconsumed_text('PR4100'))}
SELECT date_trunc('hour', try_strptime(date, '%Y%m%d%H%M%S')) AS window_start,
       cutoff_result AS result, count(*) AS n
FROM record_load WHERE try_strptime(date, '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY ALL"""

STREAM_LATEST_DELIVERY_SQL = """
SELECT path, arg_max(file_id, (modified_ts, file_id)) AS file_id, max(modified_ts) AS modified_ts,
       count(*) AS n_deliveries
FROM report_files GROUP BY path"""

COMPLETE_REPORTS_STREAM_SQL = """
SELECT f.file_id, f.path AS _file, count(DISTINCT l.line_no) AS n_lines,
       CASE WHEN bool_or((contains(f.path, 'Evolis') AND rtrim(l.text, chr(13)) = 'End of report')
                         OR (contains(f.path, 'PR4100') AND string_split(rtrim(l.text, chr(13)), '|')[1] = 'L'))
            THEN 'complete' ELSE 'unfinished' END AS status
FROM report_files f JOIN drop_folders d ON d.folder = f.folder JOIN report_lines l ON l.file_id = f.file_id
WHERE suffix(f.file_name, '.txt') AND (contains(f.path, 'Evolis') OR contains(f.path, 'PR4100'))
GROUP BY f.file_id, f.path"""
