"""DataFrame-in, DataFrame-out operators.

Operators take column names as arguments where they can and start no Spark
action of their own; writers and jobs live in ``sources`` and ``plans``.
"""
