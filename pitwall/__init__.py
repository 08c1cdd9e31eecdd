"""pitwall: a PySpark pipeline and analytics library for motor-racing data.

Raw data arrives as dated drops (one folder, or one set of rows tagged with
``file_date``, per delivery).  The library ingests the eight sources into typed
processed tables (full loads for dimensions, validated keyed upserts for
facts), derives presentation tables (race results, season standings, scored
top-ten finishes) and answers analysis questions over them.  Everything runs as
Spark DataFrame / SQL / Structured Streaming plans.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
