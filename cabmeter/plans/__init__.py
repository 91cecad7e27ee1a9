"""Jobs over a folder of record tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs with declared schemas and composes operators. They are the
entry points a scheduler or a notebook calls.
"""
