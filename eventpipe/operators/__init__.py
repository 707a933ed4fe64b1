"""DataFrame -> DataFrame operators of the event flow and its reports."""
