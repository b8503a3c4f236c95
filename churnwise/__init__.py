"""churnwise: B2B account-retention analytics on Spark.

Loads CRM, contract, product-activity and help-desk feeds into a bronze layer,
cleans and links them into silver tables, scores every active account for churn
risk (gold) and derives the reports, alerts and exports a customer-success team
works from. Every step is a DataFrame transformation, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
