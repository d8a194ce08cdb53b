"""tidemark: regional population and housing trends on Apache Spark.

The library turns parcel-level estimate tables and the publisher's estimate
workbooks into annual series per county and for the region: population
change, housing growth by structure type and the share of growth that lies
near high-capacity transit.  Every report is a lazy DataFrame plan; nothing is
collected to the Spark driver.
"""

__version__ = "0.1.0"
