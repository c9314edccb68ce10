"""careops: Spark jobs for animal-care operations data.

The package turns the tables of a zoo operations service (animals, staff,
rosters, body and feeding records, a signed feed-stock ledger, a document
store of alerts and audits, and the log of client requests) into analytics:
anomaly checks on weight and feeding series, stock balances and ledger
reconciliation, shift and certificate permission audits, bulk application of
write requests with their decisions, and reports over alert and audit logs.

Layout:
    sources    typed readers for the tables, the document export and the request log
    functions  column expressions shared by the operators (ordering, parsing)
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs: read the tables under a root folder, run, write sinks
    streaming  Structured Streaming twins of the batch checks
"""

__version__ = "0.3.0"
