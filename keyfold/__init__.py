"""keyfold: keep large keyed tables current from a history of batches, on Spark.

Subpackages:

* ``functions`` - column expressions for batch ids, key matching and tie order;
* ``sources``   - scans, safe reads, partitioned writes and atomic checkpoint appends;
* ``operators`` - DataFrame-to-DataFrame building blocks (catalog, merge, keyed
  helpers, lineage, data quality, change tracking);
* ``plans``     - runnable jobs over a folder of cost tables, each taking a
  ``SparkSession`` and that folder;
* ``streaming`` - Structured Streaming versions of the merge and landing jobs.
"""

__version__ = "0.1.0"
