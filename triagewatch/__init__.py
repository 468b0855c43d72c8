"""triagewatch: analyst workload and fatigue analytics on Spark.

The library reads alert-closure logs, validates and de-duplicates them, computes
rolling 60-minute behaviour signals per analyst, scores a bounded 0-100 fatigue
index against per-analyst baselines, tests enrichment behaviour for degradation
with a set-based Mann-Whitney rank-sum test, trains a random-forest classifier
and derives advisory and reporting tables.  Every operator is a lazy
DataFrame -> DataFrame function; whole jobs live in ``triagewatch.plans`` and the
Structured Streaming variants in ``triagewatch.streaming``.
"""

__version__ = "0.1.0"
