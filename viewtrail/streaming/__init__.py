"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, because views must be counted however late they arrive. Every job stores
its checkpoint alongside its tables and tags each commit with the micro-batch ID, which gives
exactly-once results across restarts.
"""
