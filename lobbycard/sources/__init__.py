"""Data sources and sinks: data directories, databases, the web catalogue and stores."""
