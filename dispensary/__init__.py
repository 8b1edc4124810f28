"""Retail-pharmacy data quality and analytics on Apache Spark.

The package checks raw store, product, customer, sale, prescription and
inventory extracts against declarative row rules, stages the rows that pass,
keeps the rejected ones with their reasons, and answers the chain's analytic,
dashboard and reorder questions over the staged data.  Everything is written
with the DataFrame API so that Catalyst plans it and the work scales with the
cluster; money is kept in exact decimals throughout.

Layout:

* ``schemas``      declared raw schemas and the value sets the rules use
* ``functions``    column helpers: exact half-up ratios, business keys, months
* ``operators``    the rule engine, the six table validators, derivations and
                   the reorder recommendation steps
* ``sources``      readers and writers: parquet tables, CSV extracts, JDBC
* ``plans``        analytic queries, reports, dashboard extracts and audits
* ``jobs``         end-to-end batch jobs (staging refresh, run audit, extract
                   export, reorder flow, database publish)
* ``streaming``    Structured Streaming versions of staging and the extracts
* ``queries``      one function per named query, taking a folder of raw tables
"""

__version__ = "0.1.0"
