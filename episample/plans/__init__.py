"""End-to-end jobs over a folder of workload tables; each takes ``(spark, tables_dir)``."""
