"""Structured Streaming forms of the jobs.

Every job reads a folder of record files as a stream, keeps its offsets and
state in a checkpoint under the caller's state folder, and writes what each
micro-batch produced to a folder named for the batch id, overwriting it on a
retry. Each call runs one ``availableNow`` pass: it processes everything new
and stops, so a scheduler can run the job repeatedly and stop it at any point;
the next run resumes from the checkpoint and nothing is counted twice.
"""
