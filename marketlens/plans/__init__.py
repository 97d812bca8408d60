"""Jobs: each reads the raw tables under a folder, runs operators and writes results.

Every public job takes ``(spark, tables_dir, ...)`` and returns a DataFrame that can be
inspected or written further; parameters have the defaults a daily run uses.
"""
