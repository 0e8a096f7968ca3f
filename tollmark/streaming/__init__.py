"""Tables maintained incrementally with Structured Streaming.

Charges are posted weeks after the stay and redelivered even later, yet each must be counted exactly once.
No watermark can guarantee that, so these queries retain their state indefinitely. Run them with the
RocksDB state store, as configured in ``tollmark.session``.

Each function processes all available data, stops and returns its table. Calling it again with the same
``folder`` resumes from the checkpoint. Pass a ``TriggerConfig`` with an interval to keep the query running instead.
"""
