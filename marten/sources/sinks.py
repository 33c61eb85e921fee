"""Sinks: replace a table over JDBC or under a catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               create_options: str | None = None, mode: str = "overwrite") -> None:
    """Replace (or append to) a database table over JDBC.

    ``create_options`` is passed through as ``createTableOptions`` (for
    example a table engine clause) when the table is created.  Executors write
    their partitions in parallel; ``numPartitions`` in ``properties`` caps the
    number of concurrent connections.
    """
    w = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    if create_options:
        w = w.option("createTableOptions", create_options)
    w.mode(mode).save()


def replace_table(df: DataFrame, table: str, path: str) -> None:
    """Replace what the catalog name ``table`` shows with ``df``.

    The rows are written to ``path``, a new folder, and the name is pointed at
    it only once all of them are there: readers see the old table or the new one,
    and a failed run leaves the old one in place.
    """
    df.write.parquet(path)
    location = path.replace("`", "``")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{location}`")
