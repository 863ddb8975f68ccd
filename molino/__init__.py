"""molino: word-frequency analysis and purchase classification on Spark.

The package is organised by layer:

* ``molino.functions`` -- column expressions (text cleaning, tokenising, hashing,
  matrix decoding).  They build Catalyst expressions only, so every query stays
  inside whole-stage code generation.
* ``molino.operators`` -- DataFrame-in / DataFrame-out building blocks (line
  de-duplication, tokens, counting, top-k, latest-version selection, ranking,
  classifier fitting and scoring, saved-model decoding).
* ``molino.sources`` -- readers and writers: Parquet tables, raw text files,
  counts-table sinks, model folders, versioned tables for incremental merges.
* ``molino.plans`` -- the named queries and jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``molino.streaming`` -- Structured Streaming versions of the counting,
  upsert, scoring and registry jobs.
"""

__version__ = "0.1.0"
