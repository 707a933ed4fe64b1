"""eventpipe: a Spark-native JSON event flow.

HTTP requests land in a table; accepted bodies are archived and published to a
topic folder; a parse job types each payload into ``messages`` or writes a
dead-letter row to ``errors``; an enrich job adds ``sum`` and exports NDJSON.
Every step is a DataFrame transformation or a Spark write, in batch and in
Structured Streaming, plus reports over the stage tables.
"""

from eventpipe.session import configure

__all__ = ["configure"]
