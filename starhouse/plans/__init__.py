"""Warehouse jobs and reports. Functions named after a job take ``(spark, folder)``, where
``folder`` holds the raw tables as ``<name>.parquet``; the builders they call take DataFrames."""
