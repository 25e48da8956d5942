"""scrubjay: Spark-native cleaning, querying and risk modelling of tabular data.

Sub-packages:
    sources    explicit table schemas, readers and writers
    functions  Column -> Column helpers (text, dates, numbers)
    operators  DataFrame -> DataFrame building blocks (filters, joins, ranking,
               cleaning, metrics, profiling, imputation, models, merges)
    plans      the named queries and jobs, each taking (spark, base_dir, ...)
    streaming  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
