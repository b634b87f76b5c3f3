"""vellum: Spark jobs for nested library and museum catalogues.

The package turns nested catalogue records into relational and text tables,
profiles their fields, harvests digitisation manifests and counts their pages,
and analyses catalogue text.  Every function takes and returns DataFrames and
leaves planning to Catalyst; nothing creates a SparkSession except the
command-line jobs in :mod:`vellum.jobs`.
"""

__version__ = "0.1.0"
