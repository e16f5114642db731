"""plantel: football squad registration and signing analytics on Spark.

Player deliveries are validated, given shirt numbers by position and
arrival order, and summarised in a signing report.  Every job is a plain
DataFrame transformation so that Catalyst plans it and the work spreads
over the cluster; see the README for the list of jobs.
"""

__all__ = ["schema", "session"]
