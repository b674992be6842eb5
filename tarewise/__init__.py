"""tarewise: weighbridge analytics on Spark.

Stabilises scale readings, validates tare and gross weights against each
vehicle's registered tolerance, computes net weights and lot and batch
progress, produces the screen row of every scale, and serves searchable,
paged listings of vehicle and card assignments - in batch with DataFrames
and live with Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's task-side code by value with each job.

    The few steps that run Python inside tasks (the deadband scan, stateful
    streaming) then need no copy of the package installed on the executors.
    """
    from pyspark import cloudpickle

    import tarewise

    cloudpickle.register_pickle_by_value(tarewise)


_ship_with_tasks()
