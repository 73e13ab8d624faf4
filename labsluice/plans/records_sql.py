"""Reference SQL (DuckDB dialect) for the record-block jobs (see plate_sql)."""

from labsluice.plans.plate_sql import na, ranked_lines_cte, text_files_cte

_f = "string_split(text, '|')"
_parts = f"string_split(trim({na(_f + '[3]')}, '^BRSAt'), '^')"


def _at(k: int, c: str) -> str:
    return f"max(CASE WHEN _slot = {k} THEN {c} END)"


_tags = ", ".join(_at(k, "coalesce(tag, '')") for k in range(6))
_raw = ", ".join(_at(k, "text") for k in range(6))
_plain = ("CASE WHEN regexp_full_match(_date, '[0-9]+') THEN _date "
          "WHEN TRY_CAST(_date AS DECIMAL(38,6)) IS NOT NULL "
          "THEN CAST(CAST(round_even(TRY_CAST(_date AS DECIMAL(38,6)), 0) AS DECIMAL(38,0)) AS VARCHAR) "
          "ELSE _date END")
_too_long = " OR ".join(f"coalesce(length({c}) > 50, false)" for c in
                        ("well", "sample_id", "layout", "od_for_cutoff", "s_co", "cutoff_result", "date"))

# The record pipeline's CTEs: record_files, record_ranked, record_tagged,
# record_chunks, record_blocks, record_verdicts, record_judged, record_load.
def record_ctes(files_sql: str) -> str:
    """The CTEs over a given file set (a SELECT of deliveries with folder rank)."""
    return f"""
  record_files AS ({files_sql}),
  record_ranked AS ({ranked_lines_cte('record_files')}),
  record_all AS (
    SELECT file_id, _file, line_no AS _pos, rank, text,
           {na(_f + '[1]')} AS tag, {_f}[3] AS _f2,
           {_parts}[1] AS code, {_parts}[2] AS component,
           len({_parts}) AS _n_parts,
           {na(_f + '[4]')} AS value, {na(_f + '[7]')} AS date
    FROM record_ranked WHERE rank >= 2 AND text <> ''),
  record_tagged AS (
    SELECT * FROM record_all WHERE tag IS NULL OR tag NOT IN ('P', 'C', 'L')),
  record_chunks AS (
    SELECT *, _i // 6 AS _block, CAST(_i % 6 AS INTEGER) AS _slot,
           (_n_records % 6 = 0) AS complete
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY rank) - 1 AS _i,
                 count(*) OVER (PARTITION BY file_id) AS _n_records
          FROM record_tagged)),
  record_blocks AS (
    SELECT *, {_plain} AS date, {na('_well')} AS well
    FROM (SELECT file_id, _file, _block, count(*) AS _n, max(_n_records) AS _n_records,
                 concat_ws(',', {_tags}) AS _seq,
                 {_at(1, 'component')} AS _well, {_at(1, '_n_parts')} AS _n_parts,
                 {_at(0, 'date')} AS _date,
                 {_at(1, 'value')} AS sample_id, {_at(2, 'value')} AS layout,
                 {_at(3, 'value')} AS od_for_cutoff, {_at(4, 'value')} AS s_co,
                 {_at(5, 'value')} AS cutoff_result,
                 concat_ws(chr(10), {_raw}) AS raw
          FROM record_chunks GROUP BY file_id, _file, _block)),
  record_verdicts AS (
    SELECT *, (n_records % 6 = 0 AND n_sequences <= 1) AS aligned
    FROM (SELECT file_id, _file, max(_n_records) AS n_records, count(*) AS n_blocks,
                 count(DISTINCT CASE WHEN _n = 6 THEN _seq END) AS n_sequences
          FROM record_blocks GROUP BY file_id, _file)),
  record_judged AS (
    SELECT b.*, v.aligned, coalesce(b._n_parts >= 3, false) AS _extra,
           ({_too_long}) AS _too_long
    FROM record_blocks b JOIN record_verdicts v USING (file_id)),
  record_load AS (
    SELECT _file, _block, well, sample_id, layout, od_for_cutoff, s_co, cutoff_result, date,
           DATE '2022-01-01' AS dateinsert, file_id
    FROM record_judged WHERE aligned AND NOT _extra AND NOT _too_long)"""


RECORD_CTES = record_ctes(text_files_cte('PR4100'))

RECORD_BLOCKS_LOAD_SQL = f"""WITH {RECORD_CTES}
SELECT * EXCLUDE (file_id) FROM record_load"""

RECORD_REJECTS_SELECT = """SELECT _file, -1 AS _block,
       concat_ws('; ', CASE WHEN n_records % 6 <> 0 THEN 'record count not a multiple of six' END,
                       CASE WHEN n_sequences > 1 THEN 'blocks differ in tag sequence' END) AS reason,
       NULL AS raw
FROM record_verdicts WHERE NOT aligned
UNION ALL
SELECT _file, _block,
       concat_ws('; ', CASE WHEN _extra THEN 'test code has more than two components' END,
                       CASE WHEN _too_long THEN 'text over 50 characters' END) AS reason,
       raw
FROM record_judged WHERE aligned AND (_extra OR _too_long)"""

RECORD_BLOCKS_REJECTS_SQL = f"""WITH {RECORD_CTES}
{RECORD_REJECTS_SELECT}"""

TAGGED_RECORDS_SQL = f"""WITH {RECORD_CTES}
SELECT _file, _pos, tag, code, component, value, date FROM record_tagged"""

RECORD_BLOCK_CHUNKS_SQL = f"""WITH {RECORD_CTES}
SELECT _file, _pos, _block, _slot, complete FROM record_chunks"""

RECORD_TAG_SEQUENCES_SQL = f"""WITH {RECORD_CTES}
SELECT _file, n_records, n_blocks, n_sequences, aligned FROM record_verdicts"""

MALFORMED_WELLS_SQL = f"""WITH {RECORD_CTES}
SELECT _file, _pos, _f2 AS raw,
       CASE WHEN _n_parts > 2 THEN 'extra' ELSE 'missing' END AS problem
FROM record_chunks
WHERE _slot = 1 AND (_n_parts IS NULL OR _n_parts <> 2 OR component = '')"""
