"""questrank: a Spark-native game catalog and recommendation engine.

Raw store and usage payloads become a clean catalog; the catalog feeds text
and vector features, similarity search, content, hybrid, popularity, genre
and preference rankings, context re-ranking by device, daypart, place,
weather and mood, per-user history state and offline evaluation.  Every
operator takes and returns DataFrames so that one job serves all items,
requests and users at once.
"""

__version__ = "0.1.0"
