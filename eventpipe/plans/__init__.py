"""Batch jobs and named queries over the flow's tables.

Every query function takes ``(spark, folder)``: a session and the folder
holding the landed tables, and returns a DataFrame.  Jobs that write take a
new database and work folder under ``spark.checkpoint.dir`` per call.
"""
