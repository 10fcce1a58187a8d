"""Training-data preparation on Spark: tokens, duplicates, decontamination and quality.

Each module holds one operator that takes and returns DataFrames, and a job
``(spark, base_dir) -> DataFrame`` that applies it to its table. Nothing else
in the library imports this package.
"""
