"""Batch jobs.

Every job is a function ``job(spark, data_dir, **options) -> DataFrame``. ``data_dir`` contains the
input tables. Jobs that write tables take ``lake_dir``; without it they use a new scratch
lake. Jobs whose result depends on the date take ``clock``.
"""
