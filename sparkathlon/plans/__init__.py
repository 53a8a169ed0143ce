"""End-to-end jobs and queries, grouped by topic.

Each job module defines ``run(spark, input_dir, output_dir)``, which reads input files and writes output files. Every
job and query also has a ``(spark, tables_dir)`` entry point that runs it on a directory of Parquet tables and returns
the resulting rows.
"""
