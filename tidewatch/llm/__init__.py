"""Operators for preparing language-model training data on Spark.

Each module holds one operator as DataFrame functions; :mod:`queries` applies
them to the tables of a folder with production parameters.
"""
