"""lorekeep: Spark jobs over a scraped spell catalog, its creature lists and the crawl behind them.

The package turns fetched web pages into catalog and creature records, searches the catalog by
name, components, classes and keywords, inverts creature lists into a spell index, checks
references between the two, ranks pages and creatures with PageRank, and exchanges data as JSON
and DOT. Every operator is a function from DataFrames to a DataFrame or a Column, so Catalyst sees
whole plans and Spark distributes the work.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (Arrow batch maps) travel by value,
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
