"""pitwall: incremental motor-racing analytics on Spark.

Raw feeds arrive as dated batches. pitwall loads them into typed, lineage-stamped
processed tables (snapshot replacement for dimensions, keyed upserts for facts),
derives presentation tables (race results, standings, scored finishes) by
recomputing only what each batch touches, and answers analytical questions over
them. Every operator is a DataFrame-to-DataFrame function on Spark's DataFrame,
SQL and Structured Streaming APIs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]

from pyspark import cloudpickle as _cloudpickle
import pitwall as _self

# Ship pitwall's worker-side functions (pandas UDFs, per-group functions) by
# value, so executors do not need the package on their Python path.
_cloudpickle.register_pickle_by_value(_self)
