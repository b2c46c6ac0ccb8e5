"""End-to-end jobs composed from the sources, operators and streams.

Jobs in ``files`` run on delivered files, and jobs in ``stored`` on saved models and scores. All
others take a SparkSession and a dataset directory (see ``ratecast.sources.datasets``) and return a
DataFrame. Jobs that persist data write it under their ``output`` directory, or to scratch space if
none is given.

Each ``<module>_sql`` holds the DuckDB reference queries used to test the corresponding module.
"""
