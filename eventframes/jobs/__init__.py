"""Jobs: each takes a Spark session and the folder holding the input tables
(``sensor_readings``, ``send_log``, ``topic_messages``, ``raw_payloads``,
``registry_schemas``) and returns the DataFrame it produces.  Jobs that
write sinks put them under a fresh folder below ``spark.checkpoint.dir`` and
return what they wrote, read back."""
