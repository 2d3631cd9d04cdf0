"""brainframe: cohort statistics and volumetric measurement on Spark DataFrames.

Subpackages:
  sources    readers and writers for the study tables (explicit schemas, NaN as null)
  functions  column-level helpers and distribution tails
  operators  DataFrame-to-DataFrame building blocks (cleaning, reshaping, statistics,
             regression, resampling, voxel measurement, file inventory)
  plans      end-to-end jobs that read the study tables and return or write results
  streaming  incremental versions of the inventory and measurement jobs
"""

__version__ = "0.1.0"
