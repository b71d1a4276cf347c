"""End-to-end pipelines composed from the operators (DataFrames in, DataFrames out)."""
