"""Audience and advertising analytics on Apache Spark.

The package profiles user segments (interests, demographics, device tiers),
builds keyword audiences and their overlaps, reports ad delivery and spend,
tags billing logs with time buckets in batch or as a stream, turns raw
behaviour logs into typed feature tables and sessions, learns per-user
interest weights with an online Bayesian logistic regression, and matches
channel names to categories by word-vector similarity.

Layout:

- ``sources``   readers for the warehouse tables, text logs and side files, and
                the writers (sinks) for reports.
- ``functions`` column expressions: parsing, recoding, time buckets, text export.
- ``operators`` reusable DataFrame operators: per-key counting, top-N, set
                operations on audiences, ordered sequences, sketches.
- ``plans``     the jobs: each one reads tables, runs operators and returns (or
                stores) a report.
- ``streaming`` the Structured Streaming versions of the log and report jobs.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (the regression fold, the text export,
# streaming state updates) are shipped by value, so executors do not need
# this package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
