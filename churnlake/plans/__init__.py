"""Batch jobs composed from the operators.

Some jobs have a reference statement in DuckDB SQL beside their code (the
``*.sql`` files of this folder, named for what they compute); tests run both
over the same tables and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
