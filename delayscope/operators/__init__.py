"""DataFrame -> DataFrame transformations, one per KPI table."""

from importlib import resources


def result_sql(name: str) -> str:
    """DuckDB SQL stating the expected result of the operator job ``name``.

    The statements read the stored tables as views under their own names and
    serve as independent checks of the Spark plans.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
