"""End-to-end jobs over a landing folder of raw feeds.

Every job takes `(spark, folder, ...)`, where `folder` holds the raw feeds as
`<name>.parquet`, and returns a lazy DataFrame (jobs that publish tables return what they
wrote). Parameters default to the values the scheduled runs use.
"""
