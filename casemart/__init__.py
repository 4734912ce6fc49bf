"""Casemart: clean, load, report on and audit epidemic case counts with Apache Spark.

The package is layered, and each layer depends only on those listed before it:

- ``functions``: column expressions for dates, missing values, rates and display formatting;
- ``operators``: skew-tolerant DataFrame transformations;
- ``sources``: feeds, staging files, the warehouse and relational databases;
- ``plans`` and ``streaming``: the batch and streaming jobs.
"""

__version__ = "0.1.0"
