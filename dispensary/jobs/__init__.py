"""End-to-end batch jobs: staging refresh and run audit, extract export, reorder flow, database publish.

Jobs are the only code that triggers Spark actions.  Each writes complete
tables through Spark's commit protocol and publishes a run only when all of
its tables are written.
"""
