"""paysignal: find abusive relationships in payment descriptions with Spark.

From a feed of payments it derives text, sentiment, toxicity and emotion
features per payment, aggregates them per sender, receiver and calendar month,
adds reply-direction and earlier-month context, and scores relationships with
a logistic model given as a coefficient table (or trained with MLlib).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers (Arrow batch operators) are
# shipped with their code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
