"""ledgerline: Spark jobs for card-transaction and loan-application analytics.

The package turns raw card-issuer feeds (branches, customers, transactions, a paged
loan-application API log and two request tables) into curated tables, and answers
lookups, billing runs, reports and data-quality questions over them as lazy Spark
DataFrames. Importing it starts no session and performs no I/O.

Layout:
  functions/  shared Column expressions (money sums, collated matching, date keys, phones)
  sources/    readers and writers: declared-schema feeds, JSON lines, HTTP, JDBC, published tables
  operators/  DataFrame-in, DataFrame-out jobs (cleaning, queries, reports, quality, analytics)
  plans/      end-to-end jobs over a folder of raw feeds, as run by schedulers and the CLI
  streaming/  Structured Streaming versions of ingestion, daily totals and customer edits
"""

__version__ = "0.1.0"
