"""sitegrid: turn tables of captured admin web pages into relational rosters with Spark.

The package reads captured pages (one HTML document per fetched URL), extracts the
security groups listed on each project site's group-management page, the members and
categories listed on each group's edit page, and reports pages that could not be read.
Every job is a DataFrame plan; HTML is tokenised once per page in an Arrow-batched
Python step on the executors and everything after it stays in Catalyst.
"""

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code to Python workers with the functions that use it, so that
# executors need no separate install of the package.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__all__ = ["layout"]
