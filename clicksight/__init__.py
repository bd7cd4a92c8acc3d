"""clicksight: early outcome prediction from activity logs, as Spark jobs.

Given an entity table (enrolments), an activity log (site visits) and a site
lookup, the package builds leakage-safe feature tables at cumulative day
cutoffs, checks and profiles them, splits and preprocesses them, trains and
calibrates binary classifiers with Spark MLlib and evaluates them, all as
DataFrame-to-DataFrame operations.
"""

__version__ = "0.1.0"
