"""cabflow: Spark jobs for landing, conforming, publishing and analysing
monthly taxi trip records of the Yellow and Green services.

The package is organised by role:

* ``sources``    readers for the landed line tables, the download log and the
                 typed trip, zone and weather tables;
* ``functions``  column expressions (wall-clock time parts, strict text
                 parsing, cents, path parts);
* ``operators``  DataFrame transforms (header binding, validation, profiles,
                 joins, graph and model steps);
* ``sinks``      writers for CSV, Parquet, Avro and spreadsheet workbooks;
* ``plans``      runnable jobs, each taking a SparkSession and the folder that
                 holds the input tables;
* ``streaming``  Structured Streaming ingest of newly landed files.
"""

__version__ = "0.1.0"
