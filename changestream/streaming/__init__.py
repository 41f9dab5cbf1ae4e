"""Long-running stream jobs over the event topic, built on the same
operators as the batch jobs."""
