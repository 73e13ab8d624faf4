"""Reference SQL (DuckDB dialect) for the enrollment-form jobs (see plate_sql)."""

from labsluice.plans.forms import FORM_COLUMNS, WIDTHS

_named = ",\n           ".join(f"nullif(cells[{i + 1}], '') AS {c}" for i, c in enumerate(FORM_COLUMNS))
_too_long = " OR ".join(f"coalesce(length({c}) > 50, false)" for c in FORM_COLUMNS
                        if c not in ("rowid", "collect_date", "enroll_date", "comments"))
_bad_date = " OR ".join(f"({c} IS NOT NULL AND try_strptime({c}, '%m/%d/%Y') IS NULL)"
                        for c in ("collect_date", "enroll_date"))
_typed = ", ".join(
    "TRY_CAST(rowid AS INTEGER) AS rowid" if c == "rowid" else
    f"CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) AS {c}" if c in ("collect_date", "enroll_date")
    else c for c in FORM_COLUMNS)

# The form pipeline's CTEs: form_docs, form_table, form_shapes, form_data,
# form_kept, form_load.
LATEST_FORMS = """
    SELECT * EXCLUDE (rn) FROM (
      SELECT f.*, d.folder_rank AS _dir_rank, d.site,
             row_number() OVER (PARTITION BY f.path ORDER BY f.modified_ts DESC, f.doc_id DESC) AS rn
      FROM form_files f JOIN drop_folders d ON f.folder = d.folder
      WHERE suffix(f.file_name, '.pdf')) WHERE rn = 1"""


def form_ctes(files_sql: str) -> str:
    """The CTEs over a given document set (a SELECT of form deliveries with folder rank)."""
    return f"""
  form_docs AS ({files_sql}),
  form_table AS (
    SELECT r.doc_id, d.path AS _file, d._dir_rank, r.row_no, r.cells,
           row_number() OVER (PARTITION BY r.doc_id ORDER BY r.row_no) - 1 AS _rank
    FROM (SELECT DISTINCT doc_id, row_no, cells FROM form_rows WHERE page_no = 1 AND table_no = 0) r
    JOIN form_docs d USING (doc_id)),
  form_shapes AS (
    SELECT d.doc_id, d.path AS _file, d._dir_rank, s._min_w IS NOT NULL AS _has_table,
           coalesce(s._min_w = 13 AND s._max_w = 13, false) AS _accepted
    FROM form_docs d LEFT JOIN (
      SELECT doc_id, min(len(cells)) AS _min_w, max(len(cells)) AS _max_w
      FROM form_table GROUP BY doc_id) s USING (doc_id)),
  form_data AS (
    SELECT doc_id, _file, _dir_rank, row_no AS _pos, cells,
           {_named}
    FROM form_table WHERE _rank >= 2
      AND doc_id IN (SELECT doc_id FROM form_shapes WHERE _accepted)),
  form_kept AS (
    SELECT *, (rowid IS NOT NULL AND TRY_CAST(rowid AS INTEGER) IS NULL) AS _bad_int,
           ({_bad_date}) AS _bad_date,
           coalesce(length(comments) > 4000, false) AS _long_comments,
           ({_too_long}) AS _too_long
    FROM form_data WHERE subj_age IS NOT NULL),
  form_load AS (
    SELECT _file, _pos, {_typed}, DATE '2022-01-01' AS dateinsert, doc_id, _dir_rank
    FROM form_kept
    WHERE NOT _bad_int AND NOT _bad_date AND NOT _long_comments AND NOT _too_long)"""


FORM_CTES = form_ctes(LATEST_FORMS)

ENROLLMENT_FORMS_LOAD_SQL = f"""WITH {FORM_CTES}
SELECT * EXCLUDE (doc_id, _dir_rank) FROM form_load"""

FORM_REJECTS_SELECT = """SELECT _file, -1 AS _pos,
       CASE WHEN NOT _has_table THEN 'no extracted table' ELSE 'table is not 13 cells wide' END AS reason,
       NULL AS raw
FROM form_shapes WHERE NOT _accepted
UNION ALL
SELECT _file, _pos,
       concat_ws('; ', CASE WHEN _bad_int THEN 'rowid is not an integer' END,
                       CASE WHEN _bad_date THEN 'date is not M/d/yyyy' END,
                       CASE WHEN _long_comments THEN 'comments over 4000 characters' END,
                       CASE WHEN _too_long THEN 'text over 50 characters' END) AS reason,
       array_to_string(cells, '|') AS raw
FROM form_kept WHERE _bad_int OR _bad_date OR _long_comments OR _too_long"""

ENROLLMENT_FORMS_REJECTS_SQL = f"""WITH {FORM_CTES}
{FORM_REJECTS_SELECT}"""

BLANK_FORM_LINES_SQL = f"""WITH {FORM_CTES}
SELECT s._file,
       coalesce(count(d._pos), 0) AS n_lines,
       count(CASE WHEN list_bool_and(list_transform(d.cells[2:], lambda x: x = '')) THEN 1 END) AS n_blank,
       count(CASE WHEN NOT list_bool_and(list_transform(d.cells[2:], lambda x: x = ''))
                   AND d.subj_age IS NULL THEN 1 END) AS n_no_age,
       count(CASE WHEN d.subj_age IS NOT NULL THEN 1 END) AS n_kept
FROM form_shapes s LEFT JOIN form_data d USING (doc_id)
WHERE s._accepted
GROUP BY s._file"""

_stack = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, {WIDTHS.get(c, 'NULL')} AS width FROM form_kept"
    for c in FORM_COLUMNS)

ENROLLMENT_COMPLETENESS_SQL = f"""WITH {FORM_CTES}, stacked AS ({_stack})
SELECT "column", count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE length(value) > width) AS n_too_long
FROM stacked GROUP BY "column" """
