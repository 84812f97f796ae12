"""Predefined jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Jobs that write output use a new temporary directory and return what they wrote; call the functions in
``pairsieve.plans`` to choose the output paths. Each ``*_SQL`` constant is the DuckDB reference query for the
job above it, and the tests check that their results match.
"""

TOPICS = (
    "stages",
    "files",
    "collection",
    "graph",
    "candidates",
    "quality",
    "updates",
    "streams",
    "clusters",
    "estimates",
    "learned",
)
