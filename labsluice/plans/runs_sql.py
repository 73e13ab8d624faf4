"""Reference SQL (DuckDB dialect) for audits, runs and reject summaries (see plate_sql)."""

from labsluice.plans.forms_sql import FORM_REJECTS_SELECT
from labsluice.plans.listing_sql import RUN_TS
from labsluice.plans.plate_sql import PLATE_REJECTS_SELECT, text_files_cte
from labsluice.plans.reports_sql import ALL_CTES
from labsluice.plans.records_sql import RECORD_REJECTS_SELECT

_REJECT_CTES = f"""{ALL_CTES},
  plate_rej AS ({PLATE_REJECTS_SELECT}),
  record_rej AS ({RECORD_REJECTS_SELECT}),
  form_rej AS ({FORM_REJECTS_SELECT}),
  txt AS ({text_files_cte('')}),
  ledger AS (SELECT DISTINCT path, modified_ts FROM ingest_ledger)"""


def _counts(pipeline: str, files: str, load: str, rej: str) -> str:
    return f"""
    SELECT '{pipeline}' AS pipeline, f.path AS _file, f.modified_ts,
           coalesce(l.n, 0) AS n_rows, coalesce(r.n, 0) AS n_rejected
    FROM {files} f
    LEFT JOIN (SELECT _file, count(*) AS n FROM {load} GROUP BY _file) l ON l._file = f.path
    LEFT JOIN (SELECT _file, count(*) AS n FROM {rej} GROUP BY _file) r ON r._file = f.path"""


_AUDIT = f"""
  audit_counts AS (
    {_counts('plate', 'plate_files', 'plate_load', 'plate_rej')}
    UNION ALL {_counts('record', 'record_files', 'record_load', 'record_rej')}
    UNION ALL {_counts('enrollment', 'form_docs', 'form_load', 'form_rej')}),
  audit AS (
    SELECT pipeline, _file, modified_ts,
           CASE WHEN n_rows > 0 THEN 'loaded' WHEN n_rejected > 0 THEN 'rejected' ELSE 'empty' END
             AS status, n_rows, n_rejected
    FROM audit_counts
    UNION ALL
    SELECT 'none', path, modified_ts, 'unrouted', 0, 0 FROM txt
    WHERE NOT contains(path, 'Evolis') AND NOT contains(path, 'PR4100'))"""

RUN_AUDIT_SQL = f"""WITH {_REJECT_CTES}, {_AUDIT}
SELECT {RUN_TS} AS run_ts, pipeline, _file, status, n_rows, n_rejected FROM audit"""

TEXT_REPORTS_RUN_SQL = f"""WITH {_REJECT_CTES}, {_AUDIT}
SELECT {RUN_TS} AS run_ts, pipeline, _file, status, n_rows, n_rejected FROM audit a
WHERE pipeline <> 'enrollment'
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.path = a._file AND l.modified_ts = a.modified_ts)"""

FORMS_RUN_SQL = f"""WITH {_REJECT_CTES}, {_AUDIT}
SELECT {RUN_TS} AS run_ts, pipeline, _file, status, n_rows, n_rejected FROM audit a
WHERE pipeline = 'enrollment'
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.path = a._file AND l.modified_ts = a.modified_ts)"""

REJECT_REASONS_SUMMARY_SQL = f"""WITH {_REJECT_CTES},
  all_rej AS (SELECT 'plate' AS pipeline, _file, reason FROM plate_rej
              UNION ALL SELECT 'record', _file, reason FROM record_rej
              UNION ALL SELECT 'enrollment', _file, reason FROM form_rej)
SELECT pipeline, reason, count(*) AS n_rejects, count(DISTINCT _file) AS n_files
FROM all_rej GROUP BY pipeline, reason"""

DRAIN_BACKLOG_IN_RUNS_SQL = f"""WITH {ALL_CTES}
SELECT doc_id, path,
       CAST((row_number() OVER (ORDER BY _dir_rank, path) - 1) // 2 + 1 AS INTEGER) AS run_no
FROM form_docs d
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.path = d.path AND l.modified_ts = d.modified_ts)"""

_text_cols = ("_file", "_pos", "patient_id", "assay", "well", "flag", "od", "s_co", "result",
              "instrument_id", "time", "date", "operator", "dateinsert")
_as_text = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _text_cols)
_spaces = ", ".join(f"' ' AS {c}" for c in _text_cols)

PLACEHOLDER_ON_EMPTY_SQL = f"""WITH {ALL_CTES}
SELECT {_as_text} FROM plate_load
UNION ALL
SELECT {_spaces} WHERE NOT EXISTS (SELECT 1 FROM plate_load)"""
