"""Debt-portfolio analytics on Apache Spark.

Duebook cleans a lender's obligation, payment and phone extracts, joins them into one enriched
portfolio, and builds collection reports and payment-propensity models on it.
"""

__version__ = "0.1.0"
