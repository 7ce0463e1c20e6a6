"""Restaurant-market analytics on Spark.

Raw listing scrapes are cleaned through bronze, silver and gold layers, review
text is scored for sentiment, restaurants are segmented with k-means, and a set
of market reports is derived from the results.  Every stage is a plain
``DataFrame -> DataFrame`` function, so the whole job stays one lazy plan that
Catalyst optimises end to end.

Sub-packages:

- ``functions``: ``Column -> Column`` expressions (cleaning, review parsing,
  sentiment scoring, exact rounding).
- ``operators``: ``DataFrame -> DataFrame`` steps (silver, gold, reports,
  audits, sentiment, segments).
- ``sources``: reading delivered files and the layered table catalog, and
  writing exports.
- ``plans``: whole jobs that read a data folder and run the steps in order.
- ``streaming``: incremental ingest and refresh as files land.
"""

__version__ = "0.1.0"
