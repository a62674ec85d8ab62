"""Jobs over a table folder: each function takes (spark, folder) and returns
a DataFrame; jobs that must save tables write them under the session's
shared work folder.  Reference SQL of each query sits beside these modules
as ``<query>.sql`` (DuckDB, over views named after the tables).
"""
