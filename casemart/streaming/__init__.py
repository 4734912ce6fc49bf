"""Streaming jobs that update stored tables as feed files arrive.

Each ``start_*`` function takes a stream from :mod:`~casemart.streaming.arrivals` and a
:class:`~casemart.streaming.sink.Sink`, and returns the running query. Reports can arrive months
late and must still be included, so no job sets a watermark.
"""
