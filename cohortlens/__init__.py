"""cohortlens: Spark jobs for clinical cohorts, brain images and the models built on them.

The package is organised as
  sources    declared table schemas, image-store readers and table sinks
  functions  column expressions (scalar rules and array/tensor expressions)
  operators  DataFrame -> DataFrame building blocks
  plans      the named jobs, each a function of (spark, data_dir)
  streaming  incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
