"""marea: a Spark-native warehouse for yearly fishing-sector indicators.

The package turns delivered `;`-separated indicator feeds into a star schema
(a territory dimension and three fact tables), fills gaps by distributed
linear interpolation, builds yearly totals and means per macro-area and
nation, and answers year-range reads over facts and stored series. Species
catch observations and the read-request log are analysed alongside.

Every job is a chain of DataFrame operations, so Catalyst plans it and the
work is spread over the cluster; nothing passes whole through the driver.
"""

__all__ = ["model", "session"]
