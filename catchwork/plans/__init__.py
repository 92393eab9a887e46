"""Jobs and analyses, organized into one package per domain.

Each package contains DataFrame transformations, `run_*` entry points that handle I/O, and a
`queries` module that runs them over a folder of tables. Its `sql` folder contains equivalent
plain SQL queries, which the tests use as reference implementations.
"""
