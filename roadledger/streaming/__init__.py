"""Structured Streaming jobs that incrementally update a store's tables.

Each job takes streaming DataFrames, such as those from `roadledger.sources.tables.read_stream`, and
returns the running query. Extra keyword arguments configure the trigger, for example
`availableNow=True` or `processingTime="1 minute"`.

No job uses a watermark. Points never expire and late rows are fully counted, so results don't
depend on micro-batch boundaries or restarts.
"""
