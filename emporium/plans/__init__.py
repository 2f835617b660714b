"""Query plans: the order pipeline, its reports, audits, analytics and jobs.

Each plan is a function from DataFrames to a DataFrame; each has a companion
``*_job(spark, folder)`` that reads the raw tables from ``folder`` and runs it.
"""
