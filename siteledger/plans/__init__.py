"""Jobs over a folder of input tables.

Each job is a function ``job(spark, tables_dir, **params)`` that reads the tables it needs and
applies the operators with the business's standard parameters (analysis window, reference
dates).  Parameters can be overridden per call.
"""
