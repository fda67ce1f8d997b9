"""audienceflow: customer-event analytics on Spark.

The package turns daily landing batches of raw customer events into brand and
consumer dimensions, action facts, a grading ledger, recency/frequency/monetary
(RFM) grades, latest-activity profiles and an audience-insight feed, plus the
monitoring reports and replay histories a data team needs around that job.

Layout:

* ``functions``  -- column expressions that type the raw text feed.
* ``sources``    -- readers for the landing feed and the warehouse inputs.
* ``operators``  -- DataFrame -> DataFrame building blocks (dimensions, facts,
  scoring, quartiles, profiles, quality and reporting).
* ``plans``      -- whole jobs: the nightly batch run with its warehouse, and
  the run-by-run replay histories.
* ``streaming``  -- Structured Streaming versions of the incremental tables.
* ``jobs``       -- one function per published table or report, taking a
  SparkSession and the folder that holds the input tables.
"""

__all__ = ["jobs"]
