"""Survey pipelines and reports assembled from the generic operators.

Functions named ``*_job`` take ``(spark, data_dir)``: they read the input
tables stored as ``<data_dir>/<name>.parquet`` and return the result as a
DataFrame. The other functions are DataFrame-to-DataFrame steps that a
caller can apply to stored tables of any size.
"""
