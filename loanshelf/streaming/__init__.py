"""Streaming jobs that incrementally update the stored tables as requests arrive.

A job runs in cycles. Structured Streaming ingests new data from the job's inbox exactly once; the job merges those
rows into its tables using the batch operators; and the tables are published as one version, together with the cycle
number. No watermark is used, because late requests must never be dropped. Streaming and batch jobs log processed
requests in the same tables, so they can run alternately against one database.
"""
