"""tessera: profiling, feature engineering, splitting, similarity and model
selection as composable Spark DataFrame jobs.

Subpackages:
    sources    -- table readers and writers (parquet with declared schemas,
                  CSV, whitespace text records, image tables).
    functions  -- Column-level helpers (seeded hashing, text, binning, JSON,
                  arrays) that stay inside Spark's generated code.
    operators  -- DataFrame -> DataFrame operators: relational helpers,
                  profiling, features, sampling, similarity, images, metrics,
                  models and tuning.
    plans      -- end-to-end jobs over named tables, one module per data set.
    streaming  -- applying fitted feature/model stages to streaming frames.
"""

__version__ = "0.1.0"
