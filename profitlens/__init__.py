"""profitlens: daily profit and marketing analytics for an online shop on Spark.

The package turns landed shop orders, customers, products, storefront cart
events and Meta/TikTok ad reports into staged tables, daily and monthly marts,
dashboard reports and data-quality checks.  Everything is expressed as
DataFrame transformations so that Catalyst plans and distributes the work.
"""

__version__ = "0.3.0"
