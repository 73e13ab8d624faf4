"""Reference SQL (DuckDB dialect) for plate reports and sample views (see plate_sql)."""

from labsluice.plans.forms_sql import FORM_CTES
from labsluice.plans.plate_sql import PLATE_CTES, na, plate_ctes
from labsluice.plans.records_sql import RECORD_CTES

ALL_CTES = f"""{PLATE_CTES},
{RECORD_CTES},
{FORM_CTES},
  history AS (
    SELECT trim(patient_id) AS sample, 'plate' AS source, _file, CAST(_pos AS BIGINT) AS _pos,
           result, od, CAST(date AS TIMESTAMP) AS result_ts
    FROM plate_load WHERE trim(patient_id) IS NOT NULL
    UNION ALL
    SELECT trim(sample_id), 'record', _file, _block, cutoff_result, od_for_cutoff,
           try_strptime(date, '%Y%m%d%H%M%S')
    FROM record_load WHERE trim(sample_id) IS NOT NULL),
  enrolled AS (
    SELECT e._file AS form_file, e._pos AS form_pos, trim(e.sample_ID) AS sample, e.subj_age,
           e.subj_sex, e.collect_date, h.source, h._file AS result_file, h._pos AS result_pos,
           h.result, h.result_ts
    FROM form_load e JOIN history h ON trim(e.sample_ID) = h.sample)"""

RESULTS_PER_INSTRUMENT_DAY_SQL = f"""WITH {PLATE_CTES}
SELECT instrument_id AS instrument, date AS run_date, count(*) AS n_wells,
       count(DISTINCT _file) AS n_plates, count(DISTINCT patient_id) AS n_samples
FROM plate_load GROUP BY ALL"""

POSITIVITY_BY_ASSAY_MONTH_SQL = f"""WITH {PLATE_CTES}
SELECT assay, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE result = 'POS') AS n_pos,
       count(*) FILTER (WHERE result = 'NEG') AS n_neg,
       count(*) FILTER (WHERE result = 'IND') AS n_ind,
       CASE WHEN count(*) FILTER (WHERE result IN ('POS', 'NEG', 'IND')) > 0
            THEN count(*) FILTER (WHERE result = 'POS')
                 / count(*) FILTER (WHERE result IN ('POS', 'NEG', 'IND')) END AS pos_rate
FROM plate_load WHERE patient_id IS NULL OR patient_id NOT IN ('QC-NEG', 'QC-POS')
GROUP BY ALL"""

QC_CONTROL_SUMMARY_SQL = f"""WITH {PLATE_CTES}
SELECT instrument_id AS instrument, patient_id AS control, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS n_rows, count(TRY_CAST(od AS DOUBLE)) AS n_od, avg(TRY_CAST(od AS DOUBLE)) AS mean_od,
       stddev_samp(TRY_CAST(od AS DOUBLE)) AS sd_od, min(TRY_CAST(od AS DOUBLE)) AS min_od,
       max(TRY_CAST(od AS DOUBLE)) AS max_od
FROM plate_load WHERE patient_id IN ('QC-NEG', 'QC-POS') GROUP BY ALL"""

_cells = ", ".join(
    f"arg_min(result, _pos) FILTER (WHERE c = {k}) AS c{k}" for k in range(1, 13))
PLATE_WELL_MAP_SQL = f"""WITH {PLATE_CTES}
SELECT _file, row, {_cells}
FROM (SELECT _file, _pos, result, regexp_extract(well, '^([A-H])([1-9]|1[0-2])$', 1) AS row,
             CAST(regexp_extract(well, '^([A-H])([1-9]|1[0-2])$', 2) AS INTEGER) AS c
      FROM plate_load WHERE regexp_full_match(well, '([A-H])([1-9]|1[0-2])'))
GROUP BY _file, row"""

OPERATOR_WORKLOAD_SQL = f"""WITH {PLATE_CTES}
SELECT operator, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_wells,
       count(DISTINCT _file) AS n_plates
FROM plate_load GROUP BY ALL"""

# Exact distinct counts: the Spark job's estimate must stay within 5% of these.
APPROX_DISTINCT_SAMPLES_EXACT_SQL = f"""WITH {PLATE_CTES}
SELECT instrument_id AS instrument, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT trim(patient_id)) AS approx_samples
FROM plate_load WHERE trim(patient_id) IS NOT NULL GROUP BY ALL"""

DISCORDANT_SAMPLE_RESULTS_SQL = f"""WITH {PLATE_CTES}
SELECT trim(patient_id) AS sample, assay, count(*) AS n_results,
       count(*) FILTER (WHERE result = 'POS') AS n_pos, count(*) FILTER (WHERE result = 'NEG') AS n_neg
FROM plate_load WHERE trim(patient_id) IS NOT NULL AND trim(patient_id) NOT IN ('QC-NEG', 'QC-POS')
GROUP BY ALL
HAVING count(*) FILTER (WHERE result = 'POS') > 0 AND count(*) FILTER (WHERE result = 'NEG') > 0"""

SAMPLE_RESULT_HISTORY_SQL = f"""WITH {ALL_CTES}
SELECT * FROM history"""

REPEAT_TESTED_SAMPLES_SQL = f"""WITH {ALL_CTES}
SELECT sample, count(*) AS n_tests, count(DISTINCT _file) AS n_files,
       min(result_ts) AS first_ts, max(result_ts) AS last_ts
FROM history WHERE sample NOT IN ('QC-NEG', 'QC-POS')
GROUP BY sample HAVING count(*) > 1"""

TOP_TESTED_SAMPLES_SQL = f"""WITH {ALL_CTES}
SELECT CAST(row_number() OVER (ORDER BY n_results DESC, sample ASC) AS INTEGER) AS rank, sample, n_results
FROM (SELECT sample, count(*) AS n_results FROM history GROUP BY sample)
ORDER BY n_results DESC, sample ASC LIMIT 20"""

ENROLLED_SAMPLE_RESULTS_SQL = f"""WITH {ALL_CTES}
SELECT * FROM enrolled"""

RESULTS_WITHOUT_ENROLLMENT_SQL = f"""WITH {ALL_CTES}
SELECT sample, count(*) AS n_results FROM history
WHERE sample NOT IN ('QC-NEG', 'QC-POS')
  AND sample NOT IN (SELECT trim(sample_ID) FROM form_load WHERE sample_ID IS NOT NULL)
GROUP BY sample"""

ENROLLMENT_WITHOUT_RESULTS_SQL = f"""WITH {ALL_CTES}
SELECT _file, _pos, trim(sample_ID) AS sample, enroll_date FROM form_load
WHERE sample_ID IS NOT NULL AND trim(sample_ID) NOT IN (SELECT sample FROM history)"""

COLLECT_TO_RESULT_DAYS_SQL = f"""WITH {ALL_CTES},
  pairs AS (SELECT * FROM enrolled WHERE collect_date IS NOT NULL AND result_ts IS NOT NULL),
  firsts AS (SELECT sample, min(collect_date) AS c FROM pairs GROUP BY sample)
SELECT p.sample, min(f.c) AS collect_date, min(p.result_ts) AS first_result_ts,
       CAST(date_diff('day', min(f.c), CAST(min(p.result_ts) AS DATE)) AS INTEGER) AS days
FROM pairs p JOIN firsts f USING (sample)
WHERE p.result_ts >= CAST(f.c AS TIMESTAMP)
GROUP BY p.sample"""

ENROLLMENT_BY_SITE_MONTH_SQL = f"""WITH {FORM_CTES}
SELECT d.site, CAST(date_trunc('month', l.enroll_date) AS DATE) AS month, l.samp_type, count(*) AS n,
       count(*) FILTER (WHERE upper(trim(l.subj_sex)) = 'F') AS n_f,
       count(*) FILTER (WHERE upper(trim(l.subj_sex)) = 'M') AS n_m
FROM form_load l JOIN form_docs d USING (doc_id)
GROUP BY ALL"""

FIRST_N_FORMS_SQL = f"""WITH {FORM_CTES}
SELECT * EXCLUDE (doc_id, _dir_rank) FROM form_load
WHERE doc_id IN (SELECT doc_id FROM form_docs ORDER BY _dir_rank, path LIMIT 2)"""

SAMPLE_LINK_GROUPS_SQL = f"""WITH RECURSIVE {RECORD_CTES},
  edges AS (SELECT DISTINCT trim(sample_id) AS a, layout AS b FROM record_load),
  und AS (SELECT a, b FROM edges WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
          UNION SELECT b, a FROM edges WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b),
  nodes AS (SELECT a AS node FROM edges WHERE a IS NOT NULL UNION SELECT b FROM edges WHERE b IS NOT NULL),
  reach(node, other) USING KEY (node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT r.node, u.b FROM reach r JOIN und u ON r.other = u.a),
  comp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp"""

INSTRUMENT_AGREEMENT_SQL = f"""WITH {ALL_CTES},
  pairs AS (
    SELECT p.assay, trim(p.patient_id) AS sample, p.result AS a, r.cutoff_result AS b
    FROM plate_load p JOIN record_load r ON trim(p.patient_id) = trim(r.sample_id)
    WHERE trim(p.patient_id) NOT IN ('QC-NEG', 'QC-POS')
      AND p.result IN ('POS', 'NEG', 'IND') AND r.cutoff_result IN ('POS', 'NEG', 'IND')),
  sums AS (
    SELECT assay, count(DISTINCT sample) AS n_samples, count(*) AS n_pairs,
           count(*) FILTER (WHERE a = b) AS n_agree,
           count(*) FILTER (WHERE a = 'POS') * count(*) FILTER (WHERE b = 'POS')
           + count(*) FILTER (WHERE a = 'NEG') * count(*) FILTER (WHERE b = 'NEG')
           + count(*) FILTER (WHERE a = 'IND') * count(*) FILTER (WHERE b = 'IND') AS e
    FROM pairs GROUP BY assay)
SELECT assay, n_samples, n_pairs, n_agree, n_agree / n_pairs AS agreement,
       CASE WHEN n_pairs * n_pairs <> e
            THEN (n_pairs * n_agree - e) / (n_pairs * n_pairs - e) END AS kappa
FROM sums"""

MISTYPED_SAMPLE_IDS_SQL = f"""WITH {ALL_CTES},
  unreported AS (
    SELECT trim(sample_ID) AS enrolled_sample, count(*) AS n_enrollments FROM form_load
    WHERE sample_ID IS NOT NULL AND trim(sample_ID) NOT IN (SELECT sample FROM history) GROUP BY ALL),
  orphaned AS (
    SELECT sample AS result_sample, count(*) AS n_results FROM history
    WHERE sample NOT IN ('QC-NEG', 'QC-POS')
      AND sample NOT IN (SELECT trim(sample_ID) FROM form_load WHERE sample_ID IS NOT NULL)
    GROUP BY sample)
SELECT enrolled_sample, result_sample, n_enrollments, n_results FROM unreported, orphaned
WHERE damerau_levenshtein(enrolled_sample, result_sample) = 1"""

_at = [f"max(CASE WHEN _slot = {k} THEN {{}} END)" for k in range(6)]
_block_date = ("CASE WHEN regexp_full_match(date, '[0-9]+') THEN date ELSE "
               "CAST(CAST(round_even(TRY_CAST(date AS DECIMAL(38,6)), 0) AS DECIMAL(38,0)) AS VARCHAR) END")
RECORD_BLOCK_TAG_PROFILES_SQL = f"""WITH {RECORD_CTES},
  cells AS (
    SELECT file_id, _block, _slot, coalesce(tag, '') AS tag,
           {na("string_split(text, '|')[13]")} AS instrument,
           CAST(date_trunc('month', try_strptime({_block_date}, '%Y%m%d%H%M%S')) AS DATE) AS month
    FROM record_chunks),
  blocks AS (
    SELECT coalesce({", ".join(a.format("instrument") for a in _at)}) AS instrument,
           coalesce({", ".join(a.format("month") for a in _at)}) AS month,
           string_agg(tag, '|' ORDER BY _slot) AS sequence
    FROM cells GROUP BY file_id, _block)
SELECT instrument, month, sequence, count(*) AS n_blocks,
       count(*) / sum(count(*)) OVER (PARTITION BY instrument, month) AS share
FROM blocks GROUP BY instrument, month, sequence"""

_DELIVERIES = """SELECT f.*, d.folder_rank AS _dir_rank FROM report_files f JOIN drop_folders d USING (folder)
    WHERE suffix(f.file_name, '.txt') AND contains(f.path, 'Evolis')"""
CORRECTED_PLATE_RESULTS_SQL = f"""WITH {plate_ctes(_DELIVERIES)},
  steps AS (
    SELECT file_id, path, lag(file_id) OVER (PARTITION BY path ORDER BY modified_ts, file_id) AS before
    FROM plate_files),
  wells AS (
    SELECT file_id, well, arg_min({{'p': patient_id, 'r': result}}, _pos) AS v
    FROM plate_load WHERE well IS NOT NULL GROUP BY file_id, well),
  now AS (SELECT s.file_id, s.path, w.well, w.v FROM steps s JOIN wells w USING (file_id)
          WHERE s.before IS NOT NULL),
  earlier AS (SELECT s.file_id, s.path, w.well, w.v FROM steps s JOIN wells w ON w.file_id = s.before)
SELECT coalesce(n.file_id, e.file_id) AS file_id, coalesce(n.path, e.path) AS _file,
       coalesce(n.well, e.well) AS well,
       CASE WHEN e.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       e.v.p AS old_patient_id, n.v.p AS new_patient_id, e.v.r AS old_result, n.v.r AS new_result
FROM now n FULL JOIN earlier e ON n.file_id = e.file_id AND n.well = e.well
WHERE n.file_id IS NULL OR e.file_id IS NULL OR n.v.p IS DISTINCT FROM e.v.p
   OR n.v.r IS DISTINCT FROM e.v.r"""
