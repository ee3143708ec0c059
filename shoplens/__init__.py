"""shoplens: Spark jobs and DataFrame operators for an industrial-supplies shop.

The library turns raw extracts of the shop (catalog, sales orders, purchases,
refunds, terminal orders, CRM) into monthly reports, catalog upkeep tables,
cleaned text and web extractions.  Every job is a lazy Spark plan built from
DataFrame operators; Python runs inside tasks only where Spark has no
built-in expression for the work (HTML parsing, workbook decoding).

Layout:

* ``sources``   readers: Parquet tables with declared schemas, JDBC, document
                exports, workbooks, file listings, URL fetches.
* ``sinks``     writers: report sheets, JSON Lines, blobs, queue messages,
                keyed snapshot updates.
* ``functions`` Column expressions (dates, labels, text clean-up, HTML bits).
* ``operators`` DataFrame-to-DataFrame building blocks (filters, joins,
                aggregates, windows, category tree, link extraction,
                translation).
* ``plans``     the business jobs built from the operators.
* ``streaming`` Structured Streaming versions of the jobs that follow a feed.
* ``jobs``      ready-to-run jobs that take ``(spark, root)`` with the
                standard run settings.
"""

import sys

from pyspark import cloudpickle

# Python stages (pandas UDFs, mapInPandas) run the library's own functions on
# executors.  Pickling them by value ships their code with the task, so the
# executors need PySpark but not a copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
