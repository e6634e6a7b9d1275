"""End-to-end jobs: each reads its tables from a data folder, chains operators and returns
(and where the job calls for it, writes) its result. Every job takes ``(spark, data_dir)``."""
