"""Schema-independent DataFrame operators used by the table jobs.

Column names are parameters; none of these functions knows about pizzas.
"""
