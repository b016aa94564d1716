"""A star schema of a city's building permits and planning applications.

``staging`` casts the raw exports to typed columns, ``dimensions`` and ``facts`` build the star schema,
``questions`` defines the report queries, and ``quality`` reports the source data that loading would lose.
"""
