"""cohortlens: referral-network preparation, cohort balance tables and classifier
evaluation, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared schemas, readers, ingestion with quarantine, report sinks
* ``functions`` - column expressions that fix missing-value rules, distribution helpers
* ``operators`` - DataFrame-to-DataFrame operators (referrals, cohorts, evaluation, choices)
* ``plans``     - end-to-end jobs that read tables from a folder and run the operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
