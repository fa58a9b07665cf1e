"""Structured Streaming jobs over folders of published Parquet files.

Each job reads its source folder as a stream in bounded steps
(``maxFilesPerTrigger``), keeps its progress and state in a checkpoint and
runs with ``trigger(availableNow=True)``: it processes what is published and
stops.  Rerunning on the same checkpoint resumes without loss or repeat;
a new checkpoint and sink replay everything.
"""
