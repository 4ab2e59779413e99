"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a job of (spark, folder of tables) that applies it to the corpus tables.
"""


def _ship_code_with_tasks() -> None:
    # Python tasks unpickle the functions they run. Pickling this package's
    # functions by value means executors need no installed copy of it.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
