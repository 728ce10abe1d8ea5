"""Jobs that incrementally update stored results from a stream or from batch deliveries.

An audit can't drop late-arriving lines, so no job here sets a watermark. Streaming state is
therefore never evicted; use the RocksDB state store, as ``tallytrace.session`` does.
"""
