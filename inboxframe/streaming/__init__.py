"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job resumes from its checkpoint when given the same ``output`` or ``log`` folder. No job uses
a watermark, because late messages must never be dropped. State lives in Spark's state store and
results are written through the file sink, so the cost of a micro-batch is proportional to its
size. By default a job processes the available input and returns its table. With
``StreamOptions(every=...)`` it keeps running.
"""
