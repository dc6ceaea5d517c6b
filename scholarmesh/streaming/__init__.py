"""Incremental jobs on Structured Streaming: inputs arrive as a stream, outputs stay
equal to the batch jobs over everything that has arrived."""
