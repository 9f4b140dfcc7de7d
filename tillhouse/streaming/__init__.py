"""Streaming jobs that load data and update aggregates incrementally as files arrive.

Each job streams a table's files from `data_dir` and commits to `store_dir`, which also holds its checkpoint. By
default it processes all available files, stops, and returns the stored result; the next run resumes from there.
With a trigger interval in `every`, such as "1 minute", it keeps running. `files_per_increment` limits the files per
micro-batch. Files must appear atomically, through a rename or a completed upload.
"""
