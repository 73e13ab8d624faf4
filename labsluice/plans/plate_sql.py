"""Reference SQL (DuckDB dialect) for the plate-report jobs.

Each constant states what a job returns as one SELECT over the listing
tables registered as views under their own names. The tests run them in
DuckDB and compare with the Spark jobs; they are not used by the jobs.
"""

# Missing-value spellings, as in labsluice.functions.text.NULL_TOKENS.
NULL_TOKEN_LIST = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
    "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'"
)


def na(x: str) -> str:
    return f"(CASE WHEN ({x}) IN ({NULL_TOKEN_LIST}) THEN NULL ELSE ({x}) END)"


def norm(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '[^a-z0-9]+', '_', 'g'), '_')"


def text_files_cte(token: str) -> str:
    """Latest .txt delivery per path in the drop folders, for a path token."""
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT f.*, d.folder_rank AS _dir_rank,
             row_number() OVER (PARTITION BY f.path ORDER BY f.modified_ts DESC, f.file_id DESC) AS rn
      FROM report_files f JOIN drop_folders d ON f.folder = d.folder
      WHERE suffix(f.file_name, '.txt') AND contains(f.path, '{token}')
    ) WHERE rn = 1"""


def ranked_lines_cte(files: str) -> str:
    return f"""
    SELECT l.file_id, f.path AS _file, l.line_no,
           CASE WHEN suffix(l.text, chr(13)) THEN l.text[1:-2] ELSE l.text END AS text,
           row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1 AS rank
    FROM (SELECT DISTINCT file_id, line_no, text FROM report_lines) l
    JOIN {files} f USING (file_id)"""


def _meta(key: str, normalized: bool) -> str:
    hits = []
    for r in (1, 2, 3, 5):
        k = f"string_split(_m{r}, '|')[1]"
        k = norm(k) if normalized else k
        hits.append(f"CASE WHEN {k} = '{key}' THEN {{'v': string_split(_m{r}, '|')[2]}} END")
    return na(f"(coalesce({', '.join(hits)})).v")


BODY = ("patient_id", "assay", "well", "flag", "od", "s_co", "result")
META = {"instrument_id": "Instrument ID:", "time": "Time:", "date": "DATE:",
        "operator": "Operator:"}

PER_FILE_CTE = """
    SELECT file_id,
           max(CASE WHEN text <> '' THEN rank END) AS _last,
           max(CASE WHEN rank = 23 THEN text END) AS _header,
           max(CASE WHEN rank = 1 THEN text END) AS _m1,
           max(CASE WHEN rank = 2 THEN text END) AS _m2,
           max(CASE WHEN rank = 3 THEN text END) AS _m3,
           max(CASE WHEN rank = 5 THEN text END) AS _m5
    FROM plate_ranked GROUP BY file_id"""

_bind = ",\n           ".join(
    na(f"string_split(b.text, '|')[list_position(list_transform(string_split(p._header, '|'), lambda x: {norm('x')}), '{c}')]") + f" AS {c}"
    for c in BODY)
_meta_cols = ",\n           ".join(f"{_meta(k, True)} AS {('_date_text' if k == 'date' else k)}" for k in META)
_too_long = " OR ".join(f"coalesce(length({c}) > 50, false)" for c in BODY + ("instrument_id", "time", "operator"))

# The plate pipeline's CTEs: plate_files, plate_ranked, plate_per_file, plate_bound.
def plate_ctes(files_sql: str) -> str:
    """The CTEs over a given file set (a SELECT of deliveries with folder rank)."""
    return f"""
  plate_files AS ({files_sql}),
  plate_ranked AS ({ranked_lines_cte('plate_files')}),
  plate_per_file AS ({PER_FILE_CTE}),
  plate_body AS (
    SELECT b.file_id, b._file, b.line_no AS _pos, b.text AS raw,
           {_bind},
           {_meta_cols}
    FROM plate_ranked b JOIN plate_per_file p USING (file_id)
    WHERE b.rank > 23 AND b.text <> '' AND b.rank < p._last),
  plate_bound AS (
    SELECT *, CAST(try_strptime(_date_text, '%m/%d/%Y') AS DATE) AS date,
           (_date_text IS NOT NULL AND try_strptime(_date_text, '%m/%d/%Y') IS NULL) AS _bad_date,
           ({_too_long}) AS _too_long
    FROM plate_body),
  plate_load AS (
    SELECT _file, _pos, patient_id, assay, well, flag, od, s_co, result,
           instrument_id, time, date, operator, DATE '2022-01-01' AS dateinsert, file_id
    FROM plate_bound WHERE NOT _bad_date AND NOT _too_long)"""


PLATE_CTES = plate_ctes(text_files_cte('Evolis'))

PLATE_REPORT_LOAD_SQL = f"""WITH {PLATE_CTES}
SELECT * EXCLUDE (file_id) FROM plate_load"""

PLATE_REJECTS_SELECT = f"""SELECT _file, _pos,
       concat_ws('; ', CASE WHEN _bad_date THEN 'DATE: is not a M/d/yyyy date' END,
                       CASE WHEN _too_long THEN 'text over 50 characters' END) AS reason,
       raw
FROM plate_bound WHERE _bad_date OR _too_long
UNION ALL
SELECT f.path AS _file, -1 AS _pos, 'header line missing' AS reason, NULL AS raw
FROM plate_files f LEFT JOIN plate_per_file p USING (file_id)
WHERE p._header IS NULL"""

PLATE_REPORT_REJECTS_SQL = f"""WITH {PLATE_CTES}
{PLATE_REJECTS_SELECT}"""

_verbatim = ",\n       ".join(f"{_meta(v, False)} AS {k}" for k, v in META.items())

PLATE_RUN_METADATA_SQL = f"""WITH {PLATE_CTES}
SELECT f.path AS _file,
       {_verbatim}
FROM plate_files f LEFT JOIN plate_per_file p USING (file_id)"""

PLATE_BODY_CELLS_SQL = f"""WITH {PLATE_CTES},
  cells AS (
    SELECT b._file, b.line_no AS _pos, string_split(b.text, '|') AS f,
           unnest(string_split(p._header, '|')) AS "column",
           generate_subscripts(string_split(p._header, '|'), 1) AS i
    FROM plate_ranked b JOIN plate_per_file p USING (file_id)
    WHERE b.rank > 23 AND b.text <> '' AND b.rank < p._last)
SELECT _file, _pos, "column", {na('f[i]')} AS value FROM cells"""

HEADER_LAYOUTS_SQL = f"""WITH {PLATE_CTES}
SELECT p._header AS header, count(*) AS n_files,
       min(f.modified_ts) AS first_seen, max(f.modified_ts) AS last_seen
FROM plate_files f JOIN plate_per_file p USING (file_id)
WHERE p._header IS NOT NULL
GROUP BY p._header"""
