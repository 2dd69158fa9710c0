"""Runnable jobs: ``job(spark, tables_dir) -> DataFrame`` over a store folder."""

from importlib import resources


def result_sql(name: str) -> str:
    """DuckDB SQL stating the expected result of the job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
