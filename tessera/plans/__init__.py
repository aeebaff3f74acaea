"""End-to-end jobs over named tables.  Each job is a function of
``(spark, base_dir)`` returning a DataFrame; modules hold one data set's jobs
together with the DuckDB SQL that states their results independently."""
