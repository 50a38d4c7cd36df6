"""Continuous variants of the intake and revenue jobs (Structured Streaming).

Every writer here runs inside ``foreachBatch`` and writes the micro-batch as
its own partition, named after the epoch, with overwrite of that partition
only.  When a query restarts, Spark replays the last unfinished epoch with the
same id and the same rows, so the rewrite replaces a partial write instead of
adding it twice.  What decides later rows is kept in Spark's stream state for
form posts, and for readings in the stored months that a micro-batch touches.
"""
