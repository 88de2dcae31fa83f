"""siteledger: DataFrame and Structured Streaming jobs for out-of-home media and equipment stock.

The library turns contract workbooks, bookings, site costs, market and macro series, ERP
movements, e-signature callbacks, stock movements and customer panels into analytical tables.
Every operator is a function from DataFrames to a DataFrame; the jobs in ``siteledger.plans``
read the input tables from a folder of Parquet files and apply the operators with their
standard parameters.
"""

__version__ = "0.1.0"
