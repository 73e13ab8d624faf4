"""Reference SQL (DuckDB dialect) for salvaged blocks, control look-ups and the study tables (see plate_sql)."""

from labsluice.plans.forms_sql import FORM_CTES
from labsluice.plans.plate_sql import PLATE_CTES, na
from labsluice.plans.records_sql import RECORD_CTES
from labsluice.plans.reports_sql import ALL_CTES

RESULTS_AFTER_CONTROLS_SQL = f"""WITH {PLATE_CTES},
  timed AS (
    SELECT *, try_strptime(strftime(date, '%Y-%m-%d ') || time, '%Y-%m-%d %H:%M:%S') AS run_ts,
           coalesce(trim(patient_id) IN ('QC-NEG', 'QC-POS'), false) AS is_control
    FROM plate_load),
  runs AS (
    SELECT instrument_id, run_ts, _file,
           bool_and(coalesce(result = trim(patient_id)[4:6], false)) AS ok
    FROM timed WHERE is_control AND run_ts IS NOT NULL AND instrument_id IS NOT NULL GROUP BY ALL)
SELECT t._file, t._pos, any_value(t.patient_id) AS patient_id, any_value(t.instrument_id) AS instrument_id,
       any_value(t.run_ts) AS run_ts, any_value(t.result) AS result,
       arg_max(r._file, (r.run_ts, r._file)) AS control_file,
       arg_max(r.run_ts, (r.run_ts, r._file)) AS control_ts, arg_max(r.ok, (r.run_ts, r._file)) AS control_ok
FROM timed t LEFT JOIN runs r ON r.instrument_id = t.instrument_id AND r.run_ts < t.run_ts
WHERE NOT t.is_control GROUP BY t._file, t._pos"""

STUDY_RESULTS_SQL = f"""WITH {ALL_CTES},
  with_assay AS (
    SELECT h.*, p.assay FROM history h
    LEFT JOIN plate_load p ON h.source = 'plate' AND p._file = h._file AND p._pos = h._pos
    WHERE h.result_ts IS NOT NULL),
  people AS (SELECT *, trim(sample_ID) AS sample FROM form_load WHERE sample_ID IS NOT NULL),
  owned AS (
    SELECT h.sample, h.source, h._file, h._pos, h.assay, h.result, h.od, h.result_ts,
           arg_max({{'f': e._file, 'p': e._pos}}, (e.collect_date, e._file, e._pos)) AS form
    FROM with_assay h JOIN people e ON e.sample = h.sample AND e.collect_date <= CAST(h.result_ts AS DATE)
    GROUP BY ALL),
  latest AS (
    SELECT form, source, assay, count(*) AS n_results,
           arg_max({{'r': result, 'o': od, 't': result_ts}}, (result_ts, _file, _pos)) AS last
    FROM owned GROUP BY ALL)
SELECT e._file AS form_file, e._pos AS form_pos, e.sample, e.subj_age, e.subj_sex, e.sample_antibodies, e.samp_type,
       e.collect_date, e.all_tests_excluded, l.source, l.assay, coalesce(l.n_results, 0) AS n_results,
       l.last.r AS result, l.last.o AS od, l.last.t AS result_ts
FROM people e LEFT JOIN latest l ON l.form.f = e._file AND l.form.p = e._pos"""

_told = " UNION ALL ".join(
    f"SELECT trim(sample_ID) AS sample, '{c}' AS \"column\", {v} AS value FROM form_load WHERE sample_ID IS NOT NULL"
    for c, v in {
        "subj_age": "trim(subj_age)", "subj_sex": "upper(trim(subj_sex))",
        "sample_antibodies": "array_to_string(list_sort(list_distinct(list_filter(list_transform("
                             "string_split(sample_antibodies, ','), lambda x: trim(x)), lambda x: x <> ''))), ', ')",
        "samp_type": "trim(samp_type)", "anticoagulant": "trim(anticoagulant)",
        "collect_date": "strftime(collect_date, '%Y-%m-%d')"}.items())
CONTRADICTING_ENROLLMENTS_SQL = f"""WITH {FORM_CTES},
  told AS ({_told}),
  counts AS (SELECT sample, "column", value, count(*) AS n_rows FROM told WHERE value <> '' GROUP BY ALL)
SELECT * FROM counts QUALIFY count(*) OVER (PARTITION BY sample, "column") > 1"""

_f = "string_split(text, '|')"
_parts = "string_split(trim(" + na("string_split(t1, '|')[3]") + ", '^BRSAt'), '^')"
_date = na("string_split(t0, '|')[7]")
_numbered = ", ".join(f"min(text) FILTER (WHERE NOT opens AND number = '{k}') AS t{k}, "
                      f"max(text) FILTER (WHERE NOT opens AND number = '{k}') AS u{k}" for k in range(1, 6))
_whole = " AND ".join(["t0 IS NOT NULL", "NOT stray", "parts < 3", *[f"coalesce(t{k} = u{k}, false)" for k in range(1, 6)]])
_values = {"well": na(_parts + "[2]"), **{c: na(f"string_split(t{k}, '|')[4]") for k, c in enumerate(
    ("sample_id", "layout", "od_for_cutoff", "s_co", "cutoff_result"), 1)},
    "date": f"CASE WHEN regexp_full_match({_date}, '[0-9]+') THEN {_date} "
            f"WHEN TRY_CAST({_date} AS DECIMAL(38,6)) IS NOT NULL THEN CAST(CAST(round_even("
            f"TRY_CAST({_date} AS DECIMAL(38,6)), 0) AS DECIMAL(38,0)) AS VARCHAR) ELSE {_date} END"}
_short = " AND ".join(f"coalesce(length({c}) <= 50, true)" for c in _values)
#: The blocks without the reason why one isn't recovered.
SALVAGED_RECORD_BLOCKS_SQL = f"""WITH {RECORD_CTES},
  marked AS (
    SELECT t.*, tag IS NULL OR tag <> 'R' AS opens, {_f}[2] AS number,
           sum(CASE WHEN tag IS NULL OR tag <> 'R' THEN 1 ELSE 0 END)
             OVER (PARTITION BY file_id ORDER BY rank) AS grp
    FROM record_tagged t JOIN record_verdicts v USING (file_id) WHERE NOT v.aligned),
  grouped AS (
    SELECT any_value(_file) AS _file, min(_pos) AS _pos, max(text) FILTER (WHERE opens) AS t0,
           bool_or(NOT opens AND coalesce(number NOT IN ('1', '2', '3', '4', '5'), true)) AS stray, {_numbered}
    FROM marked GROUP BY file_id, grp),
  judged AS (
    SELECT _file, _pos, {", ".join(f"{v} AS {c}" for c, v in _values.items())}, coalesce(len({_parts}), 0) AS parts,
           t0, stray, {", ".join(f"t{k}, u{k}" for k in range(1, 6))} FROM grouped)
SELECT _file, _pos, {_whole} AND {_short} AS recovered,
       {", ".join(f"CASE WHEN {_whole} AND {_short} THEN {c} END AS {c}" for c in _values)}
FROM judged"""

_name = na("name")
UNDECLARED_REPORT_FIELDS_SQL = f"""WITH {PLATE_CTES},
  whole AS (
    SELECT file_id, max(CASE WHEN rank = 23 THEN text END) AS header, max(CASE WHEN text <> '' THEN rank END) AS last
    FROM plate_ranked GROUP BY file_id HAVING max(rank) >= 23),
  names AS (
    SELECT file_id, unnest(string_split(header, '|')) AS name, unnest(range(1, len(string_split(header, '|')) + 1)) AS i
    FROM whole),
  found AS (
    SELECT 'preamble' AS place, {_f}[1] AS name, file_id, {_f}[2] AS value
    FROM plate_ranked JOIN whole USING (file_id)
    WHERE (rank = 4 OR rank BETWEEN 6 AND 22) AND contains(text, '|')
    UNION ALL SELECT 'column', name, file_id, NULL FROM names
    UNION ALL
    SELECT 'column', n.name, r.file_id, {_f}[n.i]
    FROM plate_ranked r JOIN whole w USING (file_id) JOIN names n USING (file_id)
    WHERE r.rank > 23 AND r.rank < w.last AND r.text <> ''),
  kept AS (
    SELECT place, name, file_id, {na('value')} AS value FROM found
    WHERE {_name} IS NOT NULL AND (place = 'preamble'
          OR name NOT IN ('Patient ID', 'Assay', 'Well', 'Flag', 'OD', 'S/CO', 'Result')))
SELECT place, name, count(DISTINCT file_id) AS n_files, count(DISTINCT value) AS n_values,
       CASE WHEN count(value) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')) THEN 'decimal'
            WHEN bool_and(value IS NULL OR (try_strptime(value, '%m/%d/%Y') IS NOT NULL)) THEN 'date'
            ELSE 'string' END AS type
FROM kept GROUP BY place, name"""
