"""Order-fulfilment analytics on Spark.

Loads merchants' daily order sheets, cleans and audits them, routes each
line to a label broker and carrier, builds upload manifests and pick lists,
then reconciles the tracking replies and label costs against the orders.
Every step is a DataFrame transformation, so one job covers any number of
merchants and days.
"""

__all__ = ["profiles", "schemas"]
