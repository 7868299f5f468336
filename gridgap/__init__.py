"""gridgap: charging-supply and EV-demand analytics on Spark.

The package lands the charging-station feed, yearly population responses and a
registration seed, conforms them to one state dimension and builds the state,
city, yearly and regional tables that show where charging supply lags demand,
together with the declared data-quality checks that guard them.

Layout:
  functions/  Column -> Column helpers (cleaning, typing, ratios, title case)
  sources/    readers for the landed tables and raw payloads, snapshot selection
  sinks/      snapshot publication with a load log, views and layer tables
  operators/  DataFrame -> DataFrame building blocks (conform, densify, ranks)
  quality/    data-quality checks and their declarations
  plans/      the models and reports, each a function of (spark, base_dir)
  streaming/  Structured Streaming loads and monitors over landed pages
"""

__version__ = "0.1.0"
