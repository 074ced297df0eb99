"""Sinks that write Spark data to COPY connections, files and external programs."""
