"""End-to-end jobs.  Each takes a SparkSession and a folder of Parquet tables
(``articles``, ``outlets``, ``keyword_lists``, ``feed_lines``) and returns a
DataFrame; jobs that store data write under the session's shared work folder.
"""
