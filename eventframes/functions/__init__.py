"""Column functions: framing, text, keys, time, and the JSON and Avro codecs.

Every function here returns a Column built from Spark's own expressions, so
it runs inside the JVM and, where Spark allows, inside whole-stage codegen.
"""
