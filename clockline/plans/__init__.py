"""End-to-end jobs over a folder of tables (<name>.parquet), returning result DataFrames.

Each job takes (spark, tables) where `tables` is the folder holding the input
tables; jobs that write keep their output under the session's checkpoint
directory and return what they wrote, read back.
"""
