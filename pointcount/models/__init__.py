"""Statistical models and search algorithms. Unlike plans, they run Spark jobs eagerly.

Each aggregates the records once into a small scratch table and iterates over that table.
"""
