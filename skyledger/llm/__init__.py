"""Preparing text for training language models: filtering, de-duplication, privacy, tokens and archives.

Every operator takes DataFrames and works on whole tables and whole texts. Nothing else in the package imports
this folder.
"""
