"""Quick looks at a new crawl, for the analyst who has to choose settings or explain a figure.

Every function takes a session and the folder of the Parquet inputs.
"""
