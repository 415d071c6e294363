"""tillroll: retail sales analytics on Spark.

Cleans invoice lines, scores and segments customers by recency, frequency
and monetary value, mines frequent itemsets and association rules over
invoice baskets, and reports revenue, customers and top products by country.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run on executors (workbook decoding, report
# text) are shipped by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
