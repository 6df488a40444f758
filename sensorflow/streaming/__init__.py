"""The live job on Structured Streaming."""
