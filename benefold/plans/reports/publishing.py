"""Write reports as sorted CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, monotonically_increasing_id

from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize


@dataclass(frozen=True)
class ReportFile:
    """A report's CSV output name and sort columns (ascending, nulls last)."""

    name: str
    order: tuple[str, ...]

    def publish(
        self, report: DataFrame, outputs: Outputs, single_file: bool = False
    ) -> DataFrame:
        """Overwrite the CSV output and return the rows, keeping the old output if `report` fails.

        The report is materialized first because a sort reads its input twice, once to sample range
        partition bounds. Row position in the materialized copy is the tiebreaker, so even rows
        with equal sort keys can be spread across partitions.
        """
        df = materialize(report, self.name)
        sorted_df = df.orderBy(
            *map(asc_nulls_last, self.order), monotonically_increasing_id()
        )
        outputs.csv(self.name, sorted_df, single_file=single_file)
        return df
