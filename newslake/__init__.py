"""newslake: financial-news collection, refinement and reporting as Spark jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; the composed jobs live in :mod:`newslake.plans` and the
streaming jobs in :mod:`newslake.streaming`.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python functions of this package travel to executors inside each task,
    # so workers need no installed copy of the package.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
