"""mentorlake: a Spark warehouse and retention analytics for a mentoring marketplace.

Raw exports (users, booking event log, mentor tier sheet) are typed into raw tables,
modelled into a star schema (two dimensions, session and booking facts), checked for
data quality and analysed for rebooking (retention) by mentor tier.  Every step is a
DataFrame -> DataFrame function that Spark plans and runs; I/O lives at the edges.
"""

__version__ = "0.1.0"
