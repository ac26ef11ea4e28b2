"""strata: Spark jobs for app-log pipelines, versioned wide-column tables, a social feed,
record cleansing and word streams.

Every operator is a plain function from DataFrames to DataFrames built on Spark SQL
expressions, so the same code runs in batch and, where it is stateless, in Structured
Streaming.  Jobs in :mod:`strata.plans` read the input tables from a folder and compose
the operators.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
