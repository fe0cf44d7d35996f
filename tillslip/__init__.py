"""tillslip: receipt-rewards analytics on Apache Spark.

Raw exports of a receipt-scanning rewards app (receipts, users, brands; one
extended-JSON document per exported line) are validated, cleaned, modelled into
two fact and two dimension tables, checked for quality and queried for brand,
status and spending questions.  Every step is a DataFrame transformation, so
Catalyst plans it and Spark runs it across the cluster.

Layout:

* ``sources``   -- reading export lines, writing exports and tables
* ``functions`` -- Column-level helpers (JSON field access, text cleaning, formats)
* ``operators`` -- reusable DataFrame operators (keep-latest, top-k, ranks, checks,
  connected components, size-checked broadcast)
* ``plans``     -- the jobs: cleaning, modelling, business questions, quality
  checks, profiling, marts, learned models, the warehouse refresh
* ``streaming`` -- Structured Streaming versions of the cleaning and upserts
"""

__version__ = "0.1.0"
