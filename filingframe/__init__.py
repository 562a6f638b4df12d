"""filingframe: Spark-native processing of yearly XML tax filings.

The package turns landed filing indexes and XML documents into a typed filing table, cleans
it into one row per organization and tax year, derives financial and text features, and
trains and audits MLlib models. Every operator takes and returns DataFrames so that Spark
plans, partitions and shuffles the work.

Layout:

- ``sources``   readers and writers for the project's tables, the index and landed documents
- ``operators`` DataFrame-to-DataFrame building blocks (extraction, cleaning, ranking, sampling)
- ``functions`` Column expressions (ratios, logs, tokenizer, deterministic hashing)
- ``plans``     the jobs and reports, each a function of ``(spark, data_dir)``
- ``streaming`` incremental ingest of arriving documents with Structured Streaming
"""

__version__ = "0.1.0"
