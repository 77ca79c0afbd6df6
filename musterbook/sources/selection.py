"""User-selectable dashboard filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.periods import filter_between_dates


@dataclass(frozen=True)
class Selection:
    """Inclusive date range, server and user filters, combined with AND. None disables a filter."""

    first_date: date | None = None
    last_date: date | None = None
    server_ids: Sequence[str] | None = None
    user_ids: Sequence[str] | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filters to a table scan, skipping id filters for columns that `df` lacks."""
        for column, ids in (("server_id", self.server_ids), ("user_id", self.user_ids)):
            if ids is not None and column in df.columns:
                df = df.filter(F.col(column).isin(list(ids)))
        return filter_between_dates(df, self.first_date, self.last_date)


SELECT_ALL = Selection()
