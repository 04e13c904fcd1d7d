"""Clean, query, reconcile and grade tabular data with PySpark.

The layers build on one another:

* ``functions``: column expressions.
* ``sources``: table definitions, CSV I/O, data generators and output publishing.
* ``operators``: reusable DataFrame transformations.
* ``plans``: batch jobs that take a SparkSession and a directory of tables.
* ``streaming``: jobs that incrementally update stored tables as rows arrive.
"""
