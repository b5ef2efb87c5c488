"""Streaming jobs that incrementally update stored tables as records arrive.

Field sheets can arrive months or years late and must still be processed, so no job uses a
watermark. Each job stores its checkpoint alongside its tables and produces the same result
regardless of micro-batch boundaries, arrival order or restarts.
"""
