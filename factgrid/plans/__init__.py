"""Jobs: each reads the tables of a folder and returns a DataFrame.

Every job takes (spark, folder) plus keyword parameters with the defaults of
the standard run; the building blocks live in `factgrid.operators`.
"""
