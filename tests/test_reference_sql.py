"""Each job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

import oracle
from labsluice import jobs
from labsluice.plans import (
    forms_sql,
    listing_sql,
    plate_sql,
    records_sql,
    reports_sql,
    runs_sql,
    streams_sql,
    study_sql,
)

CASES = {
    "plate_report_load": (jobs.plate_report_load, plate_sql.PLATE_REPORT_LOAD_SQL),
    "plate_report_rejects": (jobs.plate_report_rejects, plate_sql.PLATE_REPORT_REJECTS_SQL),
    "plate_run_metadata": (jobs.plate_run_metadata, plate_sql.PLATE_RUN_METADATA_SQL),
    "plate_body_cells": (jobs.plate_body_cells, plate_sql.PLATE_BODY_CELLS_SQL),
    "header_layouts": (jobs.header_layouts, plate_sql.HEADER_LAYOUTS_SQL),
    "record_blocks_load": (jobs.record_blocks_load, records_sql.RECORD_BLOCKS_LOAD_SQL),
    "record_blocks_rejects": (jobs.record_blocks_rejects, records_sql.RECORD_BLOCKS_REJECTS_SQL),
    "tagged_records": (jobs.tagged_records, records_sql.TAGGED_RECORDS_SQL),
    "record_block_chunks": (jobs.record_block_chunks, records_sql.RECORD_BLOCK_CHUNKS_SQL),
    "record_tag_sequences": (jobs.record_tag_sequences, records_sql.RECORD_TAG_SEQUENCES_SQL),
    "malformed_wells": (jobs.malformed_wells, records_sql.MALFORMED_WELLS_SQL),
    "enrollment_forms_load": (jobs.enrollment_forms_load, forms_sql.ENROLLMENT_FORMS_LOAD_SQL),
    "enrollment_forms_rejects": (jobs.enrollment_forms_rejects, forms_sql.ENROLLMENT_FORMS_REJECTS_SQL),
    "blank_form_lines": (jobs.blank_form_lines, forms_sql.BLANK_FORM_LINES_SQL),
    "enrollment_completeness": (jobs.enrollment_completeness, forms_sql.ENROLLMENT_COMPLETENESS_SQL),
    "first_n_forms": (jobs.first_n_forms, reports_sql.FIRST_N_FORMS_SQL),
    "scan_folders": (jobs.scan_folders, listing_sql.SCAN_FOLDERS_SQL),
    "route_files": (jobs.route_files, listing_sql.ROUTE_FILES_SQL),
    "unrouted_files": (jobs.unrouted_files, listing_sql.UNROUTED_FILES_SQL),
    "pending_files": (jobs.pending_files, listing_sql.PENDING_FILES_SQL),
    "resent_files": (jobs.resent_files, listing_sql.RESENT_FILES_SQL),
    "duplicate_line_deliveries": (jobs.duplicate_line_deliveries,
                                  listing_sql.DUPLICATE_LINE_DELIVERIES_SQL),
    "ingest_volume_by_day": (jobs.ingest_volume_by_day, listing_sql.INGEST_VOLUME_BY_DAY_SQL),
    "archive_names": (jobs.archive_names, listing_sql.ARCHIVE_NAMES_SQL),
    "archive_ledger_update": (jobs.archive_ledger_update, listing_sql.ARCHIVE_LEDGER_UPDATE_SQL),
    "late_file_arrivals": (jobs.late_file_arrivals, listing_sql.LATE_FILE_ARRIVALS_SQL),
    "results_per_instrument_day": (jobs.results_per_instrument_day,
                                   reports_sql.RESULTS_PER_INSTRUMENT_DAY_SQL),
    "positivity_by_assay_month": (jobs.positivity_by_assay_month,
                                  reports_sql.POSITIVITY_BY_ASSAY_MONTH_SQL),
    "qc_control_summary": (jobs.qc_control_summary, reports_sql.QC_CONTROL_SUMMARY_SQL),
    "plate_well_map": (jobs.plate_well_map, reports_sql.PLATE_WELL_MAP_SQL),
    "operator_workload": (jobs.operator_workload, reports_sql.OPERATOR_WORKLOAD_SQL),
    "discordant_sample_results": (jobs.discordant_sample_results,
                                  reports_sql.DISCORDANT_SAMPLE_RESULTS_SQL),
    "sample_result_history": (jobs.sample_result_history, reports_sql.SAMPLE_RESULT_HISTORY_SQL),
    "repeat_tested_samples": (jobs.repeat_tested_samples, reports_sql.REPEAT_TESTED_SAMPLES_SQL),
    "top_tested_samples": (jobs.top_tested_samples, reports_sql.TOP_TESTED_SAMPLES_SQL),
    "enrolled_sample_results": (jobs.enrolled_sample_results, reports_sql.ENROLLED_SAMPLE_RESULTS_SQL),
    "results_without_enrollment": (jobs.results_without_enrollment,
                                   reports_sql.RESULTS_WITHOUT_ENROLLMENT_SQL),
    "enrollment_without_results": (jobs.enrollment_without_results,
                                   reports_sql.ENROLLMENT_WITHOUT_RESULTS_SQL),
    "collect_to_result_days": (jobs.collect_to_result_days, reports_sql.COLLECT_TO_RESULT_DAYS_SQL),
    "enrollment_by_site_month": (jobs.enrollment_by_site_month,
                                 reports_sql.ENROLLMENT_BY_SITE_MONTH_SQL),
    "corrected_plate_results": (jobs.corrected_plate_results,
                                reports_sql.CORRECTED_PLATE_RESULTS_SQL),
    "instrument_agreement": (jobs.instrument_agreement,
                             reports_sql.INSTRUMENT_AGREEMENT_SQL),
    "mistyped_sample_ids": (jobs.mistyped_sample_ids,
                            reports_sql.MISTYPED_SAMPLE_IDS_SQL),
    "record_block_tag_profiles": (jobs.record_block_tag_profiles,
                                  reports_sql.RECORD_BLOCK_TAG_PROFILES_SQL),
    "contradicting_enrollments": (jobs.contradicting_enrollments, study_sql.CONTRADICTING_ENROLLMENTS_SQL),
    "results_after_controls": (jobs.results_after_controls, study_sql.RESULTS_AFTER_CONTROLS_SQL),
    "study_results": (jobs.study_results, study_sql.STUDY_RESULTS_SQL),
    "salvaged_record_blocks": (lambda spark, root: jobs.salvaged_record_blocks(spark, root).drop("reason"),
                               study_sql.SALVAGED_RECORD_BLOCKS_SQL),
    "undeclared_report_fields": (jobs.undeclared_report_fields, study_sql.UNDECLARED_REPORT_FIELDS_SQL),
    "sample_link_groups": (jobs.sample_link_groups, reports_sql.SAMPLE_LINK_GROUPS_SQL),
    "placeholder_on_empty": (jobs.placeholder_on_empty, runs_sql.PLACEHOLDER_ON_EMPTY_SQL),
    "run_audit": (jobs.run_audit, runs_sql.RUN_AUDIT_SQL),
    "text_reports_run": (jobs.text_reports_run, runs_sql.TEXT_REPORTS_RUN_SQL),
    "forms_run": (jobs.forms_run, runs_sql.FORMS_RUN_SQL),
    "drain_backlog_in_runs": (jobs.drain_backlog_in_runs, runs_sql.DRAIN_BACKLOG_IN_RUNS_SQL),
    "reject_reasons_summary": (jobs.reject_reasons_summary, runs_sql.REJECT_REASONS_SUMMARY_SQL),
    "plate_report_stream": (jobs.plate_report_stream, streams_sql.PLATE_REPORT_STREAM_SQL),
    "record_blocks_stream": (jobs.record_blocks_stream, streams_sql.RECORD_BLOCKS_STREAM_SQL),
    "enrollment_forms_stream": (jobs.enrollment_forms_stream, streams_sql.ENROLLMENT_FORMS_STREAM_SQL),
    "stream_results_per_hour": (jobs.stream_results_per_hour, streams_sql.STREAM_RESULTS_PER_HOUR_SQL),
    "complete_reports_stream": (jobs.complete_reports_stream, streams_sql.COMPLETE_REPORTS_STREAM_SQL),
    "stream_latest_delivery": (jobs.stream_latest_delivery, streams_sql.STREAM_LATEST_DELIVERY_SQL),
}

# The small scale and the table copy with nulls, repeats and repeated keys.
SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    root = os.path.join(data_root, scale)
    job, sql = CASES[name]
    oracle.assert_same(job(spark, root), oracle.duck(root), sql)
