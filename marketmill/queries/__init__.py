"""Predefined queries over a data directory that contains each of ``schemas.TABLES`` as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write their result use a new
directory under ``spark.checkpoint.dir``; call the underlying jobs directly to choose the output path.
"""

from importlib.resources import files
from string import Template


class _SqlDefinitionLookup:
    def __getitem__(self, name: str) -> str:
        return load_sql_definition(name)


def expand_sql(template: str) -> str:
    """Replace each ``${name}`` placeholder in the template with the SQL definition of that name."""
    return Template(template).substitute(_SqlDefinitionLookup())


def load_sql_definition(name: str) -> str:
    """Load and expand ``sql/<name>.sql``, a reference query in plain DuckDB SQL over the same tables.

    The definitions favor clarity over scalability. The tests validate the Spark queries against them.
    """
    return expand_sql(
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
