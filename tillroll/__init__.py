"""tillroll: retail order analytics on Apache Spark.

The library answers the everyday questions of an online shop's data team --
revenue per day, product, month, category and customer, top sellers with ties
kept, data-quality reports, parsing of raw text extracts, status-change
processing, streaming updates and a few models -- as Spark DataFrame jobs.

Every public function takes DataFrames (or a session and paths) and returns a
lazy DataFrame, so Catalyst plans and optimises the whole job; nothing is
collected to the Spark driver except bounded, one-row results.
"""

__version__ = "0.1.0"
