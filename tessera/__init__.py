"""tessera: tabular statistics and machine learning on Spark DataFrames.

Every operator takes DataFrames and returns DataFrames. Passes over the rows
run on Spark executors; only model-sized results (moment matrices, weights,
a few numbers per group) ever reach the driver.
"""

from tessera.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
