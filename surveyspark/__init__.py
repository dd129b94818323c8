"""Survey analytics on Spark.

Ingests a fixed-width public-health survey and a developer-survey export,
models them into staged views and fact tables, checks their quality, builds
distribution, ranking and cohort reports, and trains, tunes, evaluates and
explains tree-based risk classifiers -- all as distributed DataFrame and
MLlib jobs.

Layout:
    functions/  column expressions (slicing, code mapping, exact rounding)
    sources/    readers and writers (fixed-width lines, CSV, Parquet tables)
    operators/  generic DataFrame operators (filters, aggregates, windows,
                quality checks, exact stratified sampling, evaluation, SHAP)
    plans/      the survey pipelines and reports built from the operators
    streaming/  Structured Streaming versions of the ingest and counts
"""

__version__ = "0.1.0"
