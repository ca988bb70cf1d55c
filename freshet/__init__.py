"""Freshet keeps predictive models up to date on Spark as new data arrives.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``sources``: readers, writers and persisted tables.
- ``models``: learners, hyperparameter search, scoring and the model registry.
- ``jobs`` and ``streaming``: batch and streaming entry points that take their inputs and an output directory.
- ``plans``: predefined queries over a directory of standard tables.
"""

__version__ = "0.1.0"
