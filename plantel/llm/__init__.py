"""Jobs that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames;
``plantel.llm.jobs`` applies them to the tables of a folder.  Nothing else in
the library imports this subpackage.
"""
