"""orderlens: order-risk scoring and investigation analytics on Apache Spark.

The library turns nine raw tables of an online shop (users, sessions, orders,
order lines, payment attempts, shipments, refunds, a JSON product feed and a
coupon list) into one scored row per order, a ranked investigation queue,
weekly KPIs, pattern tables and dashboard views.  Every step is a lazy
DataFrame transformation, so Catalyst and AQE plan the whole job and it runs
unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
