"""Named jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs with their declared schemas, and returns a lazy DataFrame.  Jobs that
store results write them under the session's output folder
(:func:`panelseries.session.output_root`) and return what they wrote.
"""
