"""Structured Streaming jobs that incrementally update tables as files arrive.

Backfills and restatements arrive weeks late and must not be dropped, so no job sets a watermark. State
that would then grow without bound is kept in partitioned tables instead of the state store, and each
micro-batch is merged idempotently. Results therefore do not depend on arrival order, batch boundaries
or restarts.

Every job takes a stream and a ``root`` directory for its tables and checkpoint. Restarting with the
same directory resumes the job. With a trigger interval in ``every``, such as "1 minute", it runs until
stopped; otherwise it processes the available data and terminates.

Jobs that merge split each day or week into ``buckets`` by city or brand, and a micro-batch rewrites only
the affected buckets. Aim for a few hundred megabytes per bucket. A directory's bucket count cannot change.
"""
