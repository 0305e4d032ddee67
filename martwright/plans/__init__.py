"""The marketplace warehouse: source model, calendar, dimensions, facts,
cubes, reports and analyses, plus one job function per published query.

Job functions take ``(spark, data_dir)`` — the folder holding the raw
extracts as ``<name>.parquet`` — and keyword parameters with defaults, and
return a DataFrame.
"""
