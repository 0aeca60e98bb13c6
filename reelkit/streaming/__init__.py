"""Structured Streaming versions of the incremental jobs.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off. Outputs are written either by Spark's file sink (exactly
once by construction) or from ``foreachBatch`` into a folder named after the
micro-batch id, which a replayed batch overwrites rather than duplicates.
"""
