"""The Parquet warehouse: where each table lives and how it is read and written.

Every table lives at ``<root>/<name>.parquet``, either one file or a folder of part
files. A warehouse is a stack of such roots, newest first. Each load run writes into
a root of its own, so a run never overwrites a table it is reading:

* fact tables (``FACT_TABLES``) are append-only; reading one unions its parts from
  every root of the stack;
* a table of ``MONTHLY_TABLES`` is replaced month by month: a run writes the months it
  changes, and reading takes each month from the newest root that has it;
* every other table is rewritten whole by the run that changes it; reading one takes
  the newest root that has it.

The months of a fact table that need corrections can be written anew (``replace_months``): the
new months hide those of older roots, and rows appended later join them.

Rows of a fact table can be withdrawn: a run lists them in a small table of
``WITHDRAWN``, and reading the fact table leaves them out.

Plain Parquet has no transactions: a reader that lists a fact table while a load
appends to it may see a partial append. Jobs are therefore meant to run one writer at
a time, and every load is written so that rerunning it after a crash adds nothing
twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What reading a table reports when its folder is missing or has no rows written yet.
ABSENT = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}

# Append-only fact tables.
FACT_TABLES = frozenset({"flight_legs", "weather_obs", "rejected_records", "id_marks"})

# Tables replaced by month: the partition column and the date it is derived from.
MONTHLY_TABLES = {"weather_hourly": ("observation_month", "observation_date")}

# The table that lists withdrawn rows of a fact table, and the columns that name a row.
WITHDRAWN = {
    "flight_legs": ("withdrawn_legs", ["source_file", "source_row"]),
    "rejected_records": ("withdrawn_rejects", ["file_name", "row_number", "rejection_reason"]),
}

# Every table a warehouse may hold, raw inputs included.
WAREHOUSE_TABLES = [
    "flight_legs",
    "weather_obs",
    "rejected_records",
    "id_marks",
    "carrier_dim",
    "airport_dim",
    "date_dim",
    "weather_hourly",
    "load_runs",
    "flight_rows",
    "airport_rows",
    "weather_reports",
    "carrier_names",
    "station_map",
]

# Fact tables written in one folder per calendar month: the partition column and the
# date it is derived from. Month folders keep a load that brings late rows for many
# days from writing many tiny files, while a filter on the month still selects
# folders. Readers filtering on the date add the month predicate (``month_of``).
FACT_PARTITIONS = {"flight_legs": ("flight_month", "flight_date"), "weather_obs": ("observation_month", "observation_date")}


def month_of(day) -> str:
    """The month partition value ('yyyy-MM') of a date."""
    return f"{day.year:04d}-{day.month:02d}"


def _corrected(name: str) -> str:
    """Where a root keeps the months of a fact table that it replaces in older roots."""
    return f"{name}_corrected"


class Warehouse:
    """A stack of warehouse roots, newest first; writes go to the newest."""

    def __init__(
        self,
        spark: SparkSession,
        roots: list[str] | str,
        _known: dict | None = None,
        fact_root: str | None = None,
    ):
        self.spark = spark
        self.roots = [roots] if isinstance(roots, str) else list(roots)
        if not self.roots:
            raise ValueError("a warehouse needs at least one root folder")
        # When set, fact tables are appended here instead of to the newest root, and
        # read from here as well as from every root.
        self.fact_root = fact_root
        # Opened locations (None when absent), shared by every warehouse stacked on this
        # one, so each location is listed once; a write through any of them resets it.
        self._present: dict[str, DataFrame | None] = {} if _known is None else _known

    def on_top(self, root: str) -> Warehouse:
        """A warehouse that writes to ``root`` and reads this one underneath."""
        return Warehouse(self.spark, [root, *self.roots], self._present, self.fact_root)

    def with_fact_root(self, root: str) -> Warehouse:
        """This warehouse with fact tables appended to one shared folder, ``root``."""
        return Warehouse(self.spark, self.roots, self._present, root)

    @property
    def root(self) -> str:
        return self.roots[0]

    def path(self, name: str, root: str | None = None) -> str:
        if root is None:
            root = self.fact_root if (self.fact_root and name in FACT_TABLES) else self.root
        return f"{root.rstrip('/')}/{name}.parquet"

    def _open(self, path: str) -> DataFrame | None:
        if path not in self._present:
            try:
                self._present[path] = self.spark.read.parquet(path)
            except AnalysisException as error:
                if error.getCondition() not in ABSENT:
                    raise
                self._present[path] = None
        return self._present[path]

    def _exists(self, path: str) -> bool:
        return self._open(path) is not None

    def location(self, path: str) -> DataFrame | None:
        """The rows stored at one location, or None when it holds no readable table
        (absent, or only an empty append's marker files)."""
        return self._open(path)

    def _candidates(self, name: str) -> list[str]:
        roots = list(self.roots)
        if self.fact_root and name in FACT_TABLES and self.fact_root not in roots:
            roots = [self.fact_root, *roots]
        return [self.path(name, r) for r in roots]

    def _fact_parts(self, name: str) -> list[DataFrame]:
        """What each location adds to a fact table: all its rows but those of months replaced since."""
        parts, hidden = [], []
        for path in self._candidates(name):
            corrected = self._open(self.path(_corrected(name), path.rpartition("/")[0])) if name in FACT_PARTITIONS else None
            for rows in (self._open(path), corrected):
                if rows is not None and hidden:
                    month, day = FACT_PARTITIONS[name]
                    of_row = F.col(month) if month in rows.columns else F.date_format(day, "yyyy-MM")
                    rows = rows.where(of_row.isNull() | ~of_row.isin(hidden))
                if rows is not None:
                    parts.append(rows)
            if corrected is not None:
                # One value per calendar month: a bounded list.
                hidden += [r[0] for r in corrected.select(FACT_PARTITIONS[name][0]).distinct().collect()]
        return parts

    def has(self, name: str) -> bool:
        return any(self._exists(p) for p in self._candidates(name))

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read a table, optionally only some columns (pruned at the Parquet scan)."""
        paths = [p for p in self._candidates(name) if self._exists(p)]
        if not paths:
            raise FileNotFoundError(f"table {name} is in none of {self.roots}")
        if name in MONTHLY_TABLES:
            df = self._newest_months(name, paths)
        else:
            frames = self._fact_parts(name) if name in FACT_TABLES else [self._open(paths[0])]
            df = frames[0]
            for other in frames[1:]:
                df = df.unionByName(other, allowMissingColumns=True)
        if name in WITHDRAWN and self.has(WITHDRAWN[name][0]):
            listed, keys = WITHDRAWN[name]
            df = df.join(self.read(listed), keys, "left_anti").select(*df.columns)
        return df.select(*columns) if columns else df

    def _newest_months(self, name: str, paths: list[str]) -> DataFrame:
        """Each month's rows from the newest location that has it."""
        month, day = MONTHLY_TABLES[name]
        df, taken = None, set()
        for path in paths:
            stored = self._open(path)
            whole = month not in stored.columns
            # One value per calendar month: a bounded list.
            own = set() if whole else {r[0] for r in stored.select(month).distinct().collect()}
            of_row = F.date_format(day, "yyyy-MM") if whole else F.col(month)
            rows = (stored.where(~of_row.isin(sorted(taken))) if taken else stored).drop(month)
            df = rows if df is None else df.unionByName(rows)
            taken |= own
            if whole:
                break
        return df

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a fact table in the newest root (or the shared fact folder).

        Tables of ``FACT_PARTITIONS`` are written by month, sorted by date so Parquet
        row-group statistics serve date filters.
        """
        if name not in FACT_TABLES:
            raise ValueError(f"{name} is rewritten whole, not appended to")
        _write_fact(name, df, self.path(name), "append")
        self._present.pop(self.path(name), None)

    def replace_months(self, name: str, df: DataFrame) -> None:
        """Write whole months of a fact table anew, in place of what older roots hold of them.

        ``df`` has every row of these months. The newest root must not hold rows of the table
        yet: stack a new one for corrections.
        """
        if self.fact_root:
            raise ValueError("facts in a shared folder cannot be replaced by month; compact the warehouse first")
        if self._exists(self.path(name)):
            raise ValueError(f"{self.root} already holds rows of {name}")
        path = self.path(_corrected(name))
        _write_by_month(df, *FACT_PARTITIONS[name], path, "errorifexists")
        self._present.pop(path, None)

    def write(self, name: str, df: DataFrame) -> None:
        """Write a whole new version of a table into the newest root.

        The plan must not read the newest root's copy of the same table; the stack
        design guarantees that for a run that writes each table once.
        """
        if name in FACT_TABLES:
            raise ValueError(f"{name} is append-only")
        if name in MONTHLY_TABLES:
            month, day = MONTHLY_TABLES[name]
            _write_by_month(df, month, day, self.path(name), "errorifexists")
        else:
            df.write.mode("errorifexists").parquet(self.path(name))
        self._present.pop(self.path(name), None)

    def require_tables(self) -> Warehouse:
        """Fail when one of the roots holds no table at all, as a mistyped folder does."""
        for root in self.roots:
            if not any(self._exists(self.path(name, root)) for name in WAREHOUSE_TABLES):
                raise FileNotFoundError(f"no warehouse table in {root}")
        return self


def compact(w: Warehouse, root: str, tables: list[str] | None = None) -> Warehouse:
    """Write the current version of every table of ``w`` into the one folder ``root``.

    A warehouse that many load runs stacked up reads each fact table from many
    folders; the compacted copy reads it from one. The stack itself is left as it
    is, so readers of it are not disturbed.
    """
    target = Warehouse(w.spark, root)
    for name in tables or WAREHOUSE_TABLES:
        if not w.has(name):
            continue
        df = w.read(name)
        if name in FACT_TABLES:
            _write_fact(name, df, target.path(name), "errorifexists")
        else:
            df.write.mode("errorifexists").parquet(target.path(name))
    return Warehouse(w.spark, root)


def _write_fact(name: str, df: DataFrame, path: str, mode: str) -> None:
    if name in FACT_PARTITIONS:
        _write_by_month(df, *FACT_PARTITIONS[name], path, mode)
    else:
        df.write.mode(mode).parquet(path)


def _write_by_month(df: DataFrame, month: str, day: str, path: str, mode: str) -> None:
    by_month = df.withColumn(month, F.date_format(day, "yyyy-MM"))
    by_month.hint("rebalance", month).sortWithinPartitions(day).write.mode(mode).partitionBy(month).parquet(path)
