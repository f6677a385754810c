"""Retail supply-chain analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations and
``sources`` all storage I/O. ``plans`` combines them into the batch jobs and reports for each
business domain, and ``streaming`` updates tables incrementally as feed files arrive.
"""

__version__ = "0.1.0"
