"""shoplens: commerce and customer analytics on Spark.

Clickstream conversion reports, a client dimension built from sharded client
tables and nested CRM records, product-statistics profiling and an orders
regression model, social-post search and streaming capture, and follow-list
clean-up, all written as DataFrame functions that Catalyst can optimise.
"""

__version__ = "0.1.0"
