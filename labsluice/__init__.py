"""labsluice: turn laboratory drop folders into clean, typed tables with Spark.

The package reads instrument text exports (plate reports and tagged record
files) and enrollment-form tables, cleans and reshapes them with DataFrame
operators, validates them against declared schemas, and delivers the results
to tables and workbooks with an audit trail and a ledger of consumed files.

Layout:

* ``functions``  column expressions (null tokens, stamps, name rules, ...)
* ``operators``  reusable DataFrame -> DataFrame steps (positions, blocks, ...)
* ``sources``    the listing and line tables, PDF table extraction
* ``plans``      the three pipelines and the reports built on them
* ``sinks``      typed table replace, workbooks, audit and ledger
* ``streaming``  incremental ingestion with Structured Streaming
* ``jobs``       one entry point per named job, taking (spark, tables_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
