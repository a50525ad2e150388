"""Shared SQL text for the reference queries of the trip reports.

The reference queries run on DuckDB over the same Parquet tables registered
as views under their table names; they state what each job returns.
"""

# Yellow and Green trips stacked by column name with a service column.
TRIPS_CTE = """
WITH trips AS (
    SELECT 'yellow' AS service, y.*, CAST(NULL AS INTEGER) AS Trip_type FROM yellow_trips y
    UNION ALL BY NAME
    SELECT 'green' AS service, g.* FROM green_trips g
)
"""
