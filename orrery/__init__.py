"""orrery: graph mining, recommendation, stream sketches and bandit analytics on Spark.

Every operator takes and returns DataFrames. Iterative algorithms keep their
state in Parquet under the session's checkpoint directory, so lineage stays
short and a lost executor only costs the current round.
"""

__all__ = ["runtime"]
