"""Order-cut reporting and analytics on Apache Spark.

A *cut* is a quantity removed from a customer's order. The library compares the value of cuts with invoiced revenue
for each branch, and breaks the result down by product, order and sales team.
"""

__version__ = "0.1.0"
