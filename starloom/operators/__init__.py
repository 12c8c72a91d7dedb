"""Generic DataFrame operators that are independent of the retail schema and do not write tables.

All operators assume heavy skew: one key may hold a third of all rows. Groups are reduced with aggregations, which Spark
combines map-side before the shuffle; window partitions are always bounded by the calendar or an earlier aggregation.
"""
