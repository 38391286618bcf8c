"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame; jobs that publish tables
write them below the session's checkpoint folder.
"""
