"""The jobs as Structured Streaming queries.

Each takes its input streams and a table store and returns a ``DataStreamWriter``, so the caller
chooses the source and the trigger. Rows count however late they come, which rules out watermarks.
What a job must remember for ever is therefore kept in tables, committed together with its output.
A batch writes only the rows that it changes, and scans a long history without shuffling it.
"""
