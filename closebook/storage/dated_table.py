"""A Parquet table partitioned by `trade_date` period, so that a merge rewrites only the affected partitions."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.layout import (
    PERIOD_COL,
    repartition_by_key_range,
    get_layout_columns,
)
from closebook.session import create_empty_df
from closebook.storage import filesystem
from closebook.storage.published import Published

Grain = Literal["year", "month", "day"]

# A period's name is an ISO date prefix: 2024, 2024-01 or 2024-01-05.
_PERIOD_NAME_LENGTH = {"year": 4, "month": 7, "day": 10}
_MAX_DAYS_PER_PERIOD = {"year": 366, "month": 31, "day": 1}


def choose_partition_grain(size_bytes: int) -> Grain:
    """Choose a partition grain for a few years of data of this size, balancing small files against rewrite cost."""
    return (
        "year"
        if size_bytes < 256 * 1024**2
        else "month" if size_bytes < 8 * 1024**3 else "day"
    )


@dataclass(frozen=True)
class _TableState:
    """Published table metadata. `folders` maps each period to its folder, or to None if it is read from `adopted`."""

    grain: Grain
    folders: dict[str, str | None] = field(default_factory=dict)
    adopted: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    view: str | None = None

    @property
    def period(self) -> Column:
        return (
            F.col("trade_date")
            .cast("string")
            .substr(1, _PERIOD_NAME_LENGTH[self.grain])
        )


@dataclass
class PartitionRewrite:
    """An uncommitted rewrite. `stored` holds the rows being replaced; `notes` is metadata published on commit."""

    stored: DataFrame
    period: Column
    notes: dict[str, Any]
    folder: str
    is_written: bool = False

    def write(self, df: DataFrame) -> DataFrame:
        """Write the replacement rows without publishing them, and return a DataFrame over the written files.

        Input already partitioned on `period` by `repartition_by_key_range` is not shuffled again.
        """
        partitioned_df = (
            df
            if PERIOD_COL in df.columns
            else repartition_by_key_range(df, self.period)
        )
        partitioned_df.sortWithinPartitions(
            get_layout_columns(partitioned_df)
        ).write.partitionBy(PERIOD_COL).parquet(self.folder)
        self.is_written = True
        return (
            df.sparkSession.read.schema(partitioned_df.schema)
            .parquet(self.folder)
            .drop(PERIOD_COL)
        )


@dataclass(frozen=True)
class DatePartitionedTable(Published):
    """A versioned table whose `schema` must include `trade_date`. `grain` is fixed when it is first published."""

    schema: StructType
    grain: Grain = "day"

    def create(self, adopt: str | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        `adopt` is the path of existing Parquet files to use as the initial data. They are neither copied nor
        modified: each partition is read from them until a job first rewrites it.
        """
        if self.exists():
            return False
        state = _TableState(self.grain)
        if adopt:
            periods = self.periods_of(self._scan(adopt))
            state = replace(
                state,
                folders=dict.fromkeys(periods),
                adopted=filesystem.qualify_path(self.spark, adopt),
            )
        self._publish(1, asdict(state))
        return True

    def expose(self, view_name: str) -> None:
        """Register a view of the current version in the Spark catalog. Every later write redefines the view."""
        self.create()
        version = self.version()
        state = self._state(version)
        if state.view != view_name:
            self._publish(version + 1, asdict(state := replace(state, view=view_name)))
        self._define_view(state)

    def period(self) -> Column:
        """Return the expression that computes a row's period (its partition value)."""
        return self._state().period

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the sorted distinct periods in `df`. Collecting is safe because the date range bounds their count."""
        periods = [
            period for (period,) in df.select(self.period()).distinct().collect()
        ]
        if None in periods:
            raise ValueError("A row without a trade date belongs to no period")
        return sorted(periods)

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given periods, or all by default. Returns an empty DataFrame if the table does not exist."""
        return self._rows(self._state(), periods)

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the current rows from `start_date` to `end_date` inclusive, pruning partitions outside the range."""
        state = self._state()
        start_period, end_period = (
            day.isoformat()[: _PERIOD_NAME_LENGTH[state.grain]]
            for day in (start_date, end_date)
        )
        df = self._rows(
            state,
            [
                period
                for period in state.folders
                if start_period <= period <= end_period
            ],
        )
        return df.filter(F.col("trade_date").between(start_date, end_date))

    @contextmanager
    def rewriting(
        self, periods: Collection[str] | None = None
    ) -> Iterator[PartitionRewrite]:
        """Overwrite the given periods, or all by default. The write is published only if the block succeeds."""
        version = self.version()
        folder = self._fresh_folder()
        state = self._state(version)
        rewrite = PartitionRewrite(
            self._rows(state, periods),
            state.period,
            dict(state.notes),
            f"{self.root}/{folder}",
        )
        yield rewrite
        if not rewrite.is_written:
            return

        partition_names = [
            name
            for name in filesystem.list_child_names(self.spark, rewrite.folder)
            if name.startswith(f"{PERIOD_COL}=")
        ]
        written_folders = {
            name.removeprefix(f"{PERIOD_COL}="): f"{folder}/{name}"
            for name in partition_names
        }
        replaced_periods = (
            {*state.folders, *written_folders} if periods is None else set(periods)
        )
        if unexpected_periods := written_folders.keys() - replaced_periods:
            raise ValueError(
                f"Rows fall outside the periods being rewritten: {sorted(unexpected_periods)}"
            )
        unchanged_folders = {
            period: path
            for period, path in state.folders.items()
            if period not in replaced_periods
        }
        state = replace(
            state, folders=unchanged_folders | written_folders, notes=rewrite.notes
        )
        self._publish(version + 1, asdict(state))
        if state.view:
            self._define_view(state)

    def _define_view(self, state: _TableState) -> None:
        """Create or replace the view as plain SQL over Parquet folders, so it can be queried without this library."""

        def build_select_sql(path_glob: str) -> str:
            return f"SELECT {', '.join(self.schema.names)} FROM parquet.`{path_glob.replace('`', '``')}`"

        typed_nulls = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.schema
        )
        selects = [f"SELECT {typed_nulls} WHERE false"]
        if folders := ",".join(filter(None, state.folders.values())):
            root = filesystem.escape_glob(
                filesystem.qualify_path(self.spark, self.root)
            )
            selects.append(build_select_sql(f"{root}/{{{folders}}}"))
        if adopted_periods := ", ".join(
            f"'{period}'" for period, folder in state.folders.items() if not folder
        ):
            period = (
                f"left(CAST(trade_date AS STRING), {_PERIOD_NAME_LENGTH[state.grain]})"
            )
            selects.append(
                f"{build_select_sql(filesystem.escape_glob(state.adopted))} WHERE {period} IN ({adopted_periods})"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {state.view} AS {' UNION ALL '.join(selects)}"
        )

    def _state(self, version: int | None = None) -> _TableState:
        metadata = self._content(self.version() if version is None else version)
        return _TableState(**metadata) if metadata else _TableState(self.grain)

    def _scan(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _rows(self, state: _TableState, periods: Collection[str] | None) -> DataFrame:
        selected_periods = sorted(
            state.folders if periods is None else state.folders.keys() & set(periods)
        )
        managed_df = self._scan(
            *(
                f"{self.root}/{state.folders[period]}"
                for period in selected_periods
                if state.folders[period]
            )
        )
        adopted_periods = [
            period for period in selected_periods if not state.folders[period]
        ]
        if not adopted_periods:
            return managed_df
        # The date range filter can be pushed down to Parquet statistics; the filter on the period name cannot.
        start_date = F.lit(adopted_periods[0]).cast("date")
        end_date = F.lit(adopted_periods[-1]).cast("date") + (
            _MAX_DAYS_PER_PERIOD[state.grain] - 1
        )
        in_adopted_period = F.col("trade_date").between(
            start_date, end_date
        ) & state.period.isin(adopted_periods)
        return managed_df.unionByName(
            self._scan(state.adopted)
            .filter(in_adopted_period)
            .select(self.schema.names)
        )
