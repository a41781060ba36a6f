"""Helper for querying corpus tables with DuckDB."""

from pathlib import Path

import duckdb


def run_sql(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a query against the corpus tables present in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).fetchall()
