"""DataFrame-to-DataFrame building blocks.

``scan`` (running aggregates without one task per key), ``transforms``, ``layout``,
``combine``, ``rolling``, ``reconcile``, ``upsert`` and ``udfs``.
"""
