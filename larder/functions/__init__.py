"""Scalar expressions composed entirely of Spark built-in functions.

Expressions that repeat per measure or per centroid are returned as SQL strings for `selectExpr`,
`where` and `expr`. A model has hundreds of terms, and parsing one string is much cheaper than
making a JVM call for each term.
"""
