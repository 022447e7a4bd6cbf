"""larder: a Spark-native supply-chain lakehouse.

Landed product, shipment and inventory records are cleaned into typed Silver tables, aggregated
into Gold KPI tables and a graded supplier scorecard, and published to the catalog. Every job is a
DataFrame plan; see the README for the list of jobs.
"""
