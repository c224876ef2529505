"""Structured Streaming jobs. Each returns a writer; the caller sets the trigger and starts the query."""
