"""skytrack: PySpark batch and streaming analytics over airline on-time feeds and
music listening data.

Every job is a declarative DataFrame plan: parsing, filtering, joins, grouping and
windows run inside Spark's JVM engine, so Catalyst prunes columns, pushes filters to
the Parquet scan and adaptive execution sizes shuffles at run time.

Layout:
    functions/  column expressions (CSV tokenising, number/date parsing, report text)
    operators/  DataFrame -> DataFrame building blocks (filters, connection joins,
                gap-filled series, ranking, de-duplication, graph iterations)
    sources/    readers and writers (raw flight lines, delimited text, keyed tables,
                catalog tables, delivery replay for streams)
    plans/      the analyses, each a function of (spark, tables_dir)
    streaming/  Structured Streaming versions of the delivery-driven jobs
"""

__version__ = "0.1.0"
