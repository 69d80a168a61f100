"""footfall: attendance forecasting and staff planning for a network of venues, on Spark.

The library turns raw venue feeds (ticket scans, planning sheets, rail incidents,
station weather, holiday calendars, monthly tourism figures) into daily modelling
tables, derives calendar, lag, rolling and as-of features, trains MLlib models for
demand per visitor segment and for the staffing level, and scores what-if requests
in bulk. Every step is a DataFrame -> DataFrame function keyed by venue, so work
is distributed across venues and days.
"""

__version__ = "0.1.0"
