"""The ride jobs: stage builders over DataFrames and query entry points that
take ``(spark, data_dir)`` and read the tables in that folder."""
