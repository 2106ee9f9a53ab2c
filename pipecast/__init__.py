"""pipecast: sales-pipeline revenue forecasting and billing-backlog reporting on Spark.

Raw funnel exports, sheet grids, the client-history upsert log and two backlog
feeds go in; dated, probability-weighted billing events and the tables built
from them come out. Every operator is a DataFrame-to-DataFrame function made of
Spark built-ins.
"""
