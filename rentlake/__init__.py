"""Spark-native analytics for rental property listings.

The package turns a lake of saved listing pages and CSV extracts into a clean,
deduplicated fact table and computes neighbourhood market statistics, search,
budget recommendations and rule-based valuations from it.  Every operator is a
``DataFrame -> DataFrame`` transformation; the jobs in :mod:`rentlake.plans`
read the stored tables and compose them.
"""

__version__ = "0.1.0"
