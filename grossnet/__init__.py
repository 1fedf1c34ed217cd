"""grossnet: sales, finance and forecast analytics on Apache Spark.

The library turns a hardware maker's star schema (customers, products, monthly
sales, list prices, deductions and forecasts) into gross-to-net revenue
reports, rankings, forecast-accuracy measures and market badges.  Every
operator is a lazy DataFrame transform, so Catalyst plans the whole report and
nothing is collected to the Spark driver.
"""

from grossnet.sources.tables import Tables, table_scan

__all__ = ["Tables", "table_scan"]
