"""Named reports over a folder of Parquet tables, each a function ``(spark, data_dir)``,
and the end-to-end jobs in :mod:`loglens.plans.jobs`."""
