"""Reference DuckDB SQL for some of the text queries, used by tests to compute expected results."""

from importlib import resources


def expected_sql(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text()
