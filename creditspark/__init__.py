"""Credit-risk analytics on Spark: loan panels, PD/LGD modelling and model validation.

Every operator takes and returns Spark DataFrames (or Column expressions) so that
the work stays inside Spark's optimizer and runs partitioned on a cluster.
"""

__version__ = "0.1.0"
