"""Jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job function takes ``(spark, root)`` where ``root`` is the folder holding
the ``<table>.parquet`` files, and composes operators from ``sluice.operators``.
"""

# The data's "now": all cleaning jobs fix it once so reruns agree.
AS_OF = "2025-07-01 00:00:00"
AS_OF_DATE = "2025-07-01"
