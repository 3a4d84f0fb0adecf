"""Job-market analytics on Spark.

Cleans scraped job postings and their skill lists, labels skills with themes, scores job roles as
course opportunities, fits weekly trends and answers the dashboard reports, all as DataFrame
operators that run unchanged on a laptop sample and on a cluster.

Layout:
    functions/  column expressions (text normalising, noise rules, dates, seed themes, locations)
    operators/  DataFrame -> DataFrame building blocks
    sources/    explicit-schema readers for the raw feeds (parquet and CSV)
    plans/      jobs that bind a table folder to the operators, and the publishing batch
    streaming/  Structured Streaming versions of the ingest and running counts
"""

__version__ = "0.1.0"
