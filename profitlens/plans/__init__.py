"""Business plans: staging, marts, reports, ads, carts, stock and checks.

Each function maps DataFrames to a DataFrame.  ``profitlens.plans.model``
wires them over the landed tables of one folder and ``profitlens.plans.jobs``
exposes one runnable job per output table.
"""
