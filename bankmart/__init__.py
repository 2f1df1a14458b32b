"""bankmart: a retail-banking warehouse on Spark.

Lands raw bank feeds with lineage; deduplicates, corrects, validates and
fraud-labels transactions; classifies customers and loans; publishes a
per-customer profile, a loan-portfolio risk mart and a daily fraud-by-channel
mart; and serves BI reports, audits, analytics, streaming jobs and a fraud
model over the same tables.
"""

__version__ = "0.1.0"
