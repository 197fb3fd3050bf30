"""Monthly rebalancing: target weights for each month's universe and the resulting returns.

Quotas limit each month's selection (about 200 assets by default), so a month is small enough to
process as a single group.
"""
