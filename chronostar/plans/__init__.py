"""Register jobs: acquisition, versioning, the star, analyses, profiling,
warehouse checks, update merges and the staged warehouse build.

Library functions take DataFrames; every ``*_job(spark, source_dir)`` reads
the register tables from a folder and runs one query with its documented
defaults.
"""
