"""cohortline: observational cohort analytics on Spark.

DataFrame-in, DataFrame-out building blocks for linking hospital extracts into
an analysis cohort, choosing observations nearest an anchor date, deriving
body-composition and mutation features, describing groups with significance
tests, and fitting batches of logistic and survival models as distributed jobs.

Sub-packages:

* ``sources``   - declared extract schemas, ingest, dated snapshots, workbooks
* ``functions`` - column expressions (text cleaning, dates, body measures)
* ``operators`` - reusable distributed operators (ordered scans, quantiles,
                  summaries, tests, survival, regression, result tables)
* ``plans``     - the study's jobs: screening, linkage, features, description,
                  models, audits and the end-to-end run
* ``streaming`` - incremental versions of the ingest and upsert jobs
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    # Python tasks (mapInPandas) unpickle the functions they run. Pickling
    # this package's functions by value means executors need no copy of the
    # package installed or added with --py-files.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
