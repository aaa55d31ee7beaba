"""Reading only the partitions of a stored table that a new load can affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_date_filter(rows: DataFrame, *columns: str) -> Column:
    """True where each of the date ``columns`` has a value that it also has in ``rows``, null included.

    The dates are fetched, which the calendar bounds, and become literals. These prune partitions and row groups
    where a join would read them all.
    """
    fetched = (
        rows.select(*columns).distinct().select(*map(F.unix_date, columns)).collect()
    )
    condition = F.lit(True)
    for position, column in enumerate(columns):
        days = {row[position] for row in fetched}
        listed = F.col(column).isin(
            [F.date_from_unix_date(F.lit(day)) for day in days - {None}]
        )
        condition &= (listed | F.isnull(column)) if None in days else listed
    return condition
