"""Structured Streaming jobs: per-conversation intents, per-listing state and
recommendations for arriving requests.

Every job writes through ``foreachBatch`` into a folder per micro-batch id; the
checkpoint records which batches are done, and a batch replayed after a failure
appends the same rows again, which readers fold into one when they build the
current table.
"""
