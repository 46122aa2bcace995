"""The stored tables as Parquet files under one folder on shared storage.

A commit writes the new rows to a folder of their own and then a small file that lists the folders of the table. Readers
follow the newest list, so a commit counts as a whole or not at all: a stop before the list leaves the table as it was.
One list may name several tables, which then change together.
DataFrames read before a commit stay valid. ``daily_weather`` has a folder for each month, and a load replaces only the
months that it touches. A table can begin with files that lie elsewhere: they are listed, never copied or changed.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import ensure_rdd_checkpoint_dir, shared_checkpoint_dir
from skyledger.sources.tables import SCHEMAS

# Quarantine tables: rejected country records and unreadable weather payloads.
COUNTRY_REJECTS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("country_name", T.StringType()),
    T.StructField("reject_reason", T.StringType()), T.StructField("loaded_at", T.TimestampType())])
MALFORMED_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("country_name", T.StringType()), T.StructField("problem", T.StringType()),
    T.StructField("loaded_at", T.TimestampType())])
# Names that were merged into another one.
MERGED_COUNTRIES = T.StructType([
    T.StructField("country_name", T.StringType()), T.StructField("kept_name", T.StringType())])
_MEASURES = SCHEMAS["daily_weather"].fields[2:7]
# Parsed days that broke a constraint of daily_weather, and the refused runs that good days were recovered from.
REFUSED_DAYS = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("run_id", T.LongType()), T.StructField("country_name", T.StringType()),
    T.StructField("date", T.DateType()), *_MEASURES, T.StructField("violation", T.StringType()),
    T.StructField("loaded_at", T.TimestampType())])
RECOVERED_DAYS = T.StructType([
    T.StructField("country_name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("recovered_from", T.LongType())])
# Every state that each stored day had.
DAILY_WEATHER_VERSIONS = T.StructType([
    T.StructField("country_name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("version", T.IntegerType()), *_MEASURES, T.StructField("run_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType())])

TABLES: dict[str, T.StructType] = {
    "raw_countries": SCHEMAS["raw_countries"],
    "raw_weather": SCHEMAS["raw_weather"],
    "countries": SCHEMAS["countries"],
    "daily_weather": SCHEMAS["daily_weather"],
    "country_rejects": COUNTRY_REJECTS,
    "malformed_payloads": MALFORMED_PAYLOADS,
    "merged_countries": MERGED_COUNTRIES,
    "refused_days": REFUSED_DAYS,
    "recovered_days": RECOVERED_DAYS,
    "daily_weather_versions": DAILY_WEATHER_VERSIONS,
}
MONTH = "month"
#: Begins the entry of files that lie outside the warehouse.
ADOPTED = "adopted "
#: Stands before each month of such files that newer rows have replaced.
REPLACED = " without "
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """The stored tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """The sorted names in a folder that begin with ``prefix``."""
        if not self._fs.exists(self._path(folder)):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(self._path(folder)))
        return sorted(name for name in names if name.startswith(prefix))

    def _newest(self, table: str) -> tuple[int, list[str]]:
        """The number of the table's newest list, 0 if it has none, and its entries."""
        own = self.names(table, "list-")
        number, entries = (int(own[-1][5:]) + 1, None) if own else (0, [])
        for name in self.names("shared", "list-"):
            for line in self._text(f"shared/{name}"):
                named, at, *shared = line.split("\t")
                if named == table and int(at) > number:
                    number, entries = int(at), shared
        return number, self._text(f"{table}/{own[-1]}") if entries is None else entries

    def _text(self, name: str) -> list[str]:
        stream = self._fs.open(self._path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()

    def exists(self, table: str) -> bool:
        return self._newest(table)[0] > 0

    def entries(self, table: str) -> list[str]:
        """What holds the table now: folders of its own, and adopted files."""
        return self._newest(table)[1]

    def list_entries(self, contents: dict[str, list[str]]) -> None:
        """Make some entries the content of each table, of all of them in one rename."""
        numbers = {table: self._newest(table)[0] + 1 for table in contents}
        if len(contents) == 1:
            (folder, lines), = contents.items()
            place = numbers[folder] - 1
        else:
            folder, place = "shared", len(self.names("shared", "list-"))
            lines = ["\t".join([table, str(numbers[table]), *entries]) for table, entries in contents.items()]
        draft = self._path(f"{folder}/_draft-{uuid4().hex}")
        stream = self._fs.create(draft)
        stream.write(bytearray("\n".join(lines).encode()))
        stream.close()
        if not self._fs.rename(draft, self._path(f"{folder}/list-{place:09d}")):
            raise RuntimeError(f"another writer changed {self.root}/{folder} during this commit")

    def ensure_tables(self) -> None:
        """Create every table that is absent, leaving existing data alone."""
        for table in TABLES:
            if not self.exists(table):
                self.list_entries({table: []})

    def seed(self, tables: dict[str, DataFrame | str]) -> None:
        """Start absent tables from existing state (for example the stored tables of an earlier system).

        Rows are copied; Parquet files given by their address are listed where they lie. Tables already present are
        left alone.
        """
        for table, rows in tables.items():
            if not self.exists(table):
                if isinstance(rows, str):
                    self.list_entries({table: [f"{ADOPTED}{rows}"]})
                else:
                    self.commit(table, rows)

    def read(self, table: str, months: list[dt.date | None] | None = None, lasting: bool = False) -> DataFrame:
        """A stored table with its declared columns; of ``daily_weather`` only the given months, if any are given.

        With ``lasting``, the rows that this warehouse wrote are checkpointed, so the result outlives its files.
        """
        entries = self.entries(table)
        own = [entry for entry in entries if not entry.startswith(ADOPTED)]
        if months is not None:
            wanted = _month_folders(months)
            own = [folder for folder in own if folder.rpartition("/")[2] in wanted]
        reader = self.spark.read.schema(TABLES[table])
        found = reader.parquet(*(f"{self.root}/{table}/{folder}" for folder in own)) if own else \
            self._empty(table)
        if lasting and own:
            found = found.checkpoint()
        for entry in entries:
            if entry.startswith(ADOPTED):
                address, *replaced = entry.removeprefix(ADOPTED).split(REPLACED)
                rows = reader.parquet(address)
                if months is not None:
                    rows = of_months(rows, months)
                if replaced:
                    rows = rows.where(~_month_name().isin(replaced))
                found = found.unionByName(rows) if own else rows
                own = own or [entry]
        return found

    def _empty(self, table: str) -> DataFrame:
        """A table without rows, which a join can leave out of its plan."""
        return self.spark.range(1).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in TABLES[table])).where(F.lit(False))

    def commit(self, table: str, state: DataFrame, months: list[dt.date | None] | None = None) -> None:
        """Replace a table by ``state``; with ``months``, only those months of ``daily_weather``.

        A listed month without rows in ``state`` ends up empty.
        """
        self.list_entries({table: self._written(table, state, months)})

    def commit_together(self, states: dict[str, DataFrame], months: list[dt.date | None] | None = None) -> None:
        """Replace several tables at once, as ``commit`` does: after a stop all are old or all are new."""
        self.list_entries({table: self._written(table, state, months if table == "daily_weather" else None)
                    for table, state in states.items()})

    def _written(self, table: str, state: DataFrame, months: list[dt.date | None] | None) -> list[str]:
        """Write new rows to a folder of their own; returns the entries of the table's next list."""
        version = f"rows-{uuid4().hex}"
        state = state.select(*TABLES[table].names)
        if table != "daily_weather":
            state.write.parquet(f"{self.root}/{table}/{version}")
            return [version]
        # Rows of a month are gathered into few files; adaptive execution splits a large month.
        with_month(state).hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH).parquet(f"{self.root}/{table}/{version}")
        written = [f"{version}/{name}" for name in self.names(f"{table}/{version}", f"{MONTH}=")]
        if months is None:
            return written
        replaced, kept = _month_folders(months), []
        for entry in self.entries(table):
            if entry.startswith(ADOPTED):
                gone = set(entry.split(REPLACED)[1:])
                kept.append(entry + "".join(f"{REPLACED}{name}" for name in sorted(replaced - gone)))
            elif entry.rpartition("/")[2] not in replaced:
                kept.append(entry)
        return kept + written


def _month_name() -> Column:
    """The folder name of a row's month."""
    return F.concat(F.lit(f"{MONTH}="), F.coalesce(F.trunc("date", "month").cast("string"), F.lit(NO_MONTH)))


def of_months(daily: DataFrame, months: list[dt.date | None]) -> DataFrame:
    """The days of some months, None for days without a date; files that lie wholly outside them are skipped."""
    names = sorted(_month_folders(months))
    dates = [name.partition("=")[2] for name in names if not name.endswith(NO_MONTH)]
    rows = daily.where(_month_name().isin(names))
    if len(dates) < len(names) or not dates:
        return rows
    return rows.where(F.col("date").between(F.lit(dates[0]).cast("date"), F.last_day(F.lit(dates[-1]).cast("date"))))


def _month_folders(months: list[dt.date | None]) -> set[str]:
    return {f"{MONTH}={month or NO_MONTH}" for month in months}


def with_month(daily: DataFrame) -> DataFrame:
    """Add the ``month`` partition column (first day of the date's month)."""
    return daily.withColumn(MONTH, F.trunc("date", "month"))


def months_of(daily: DataFrame) -> list[dt.date | None]:
    """The months that hold a row, a list that the calendar bounds."""
    return [row[MONTH] for row in with_month(daily.select("date")).select(MONTH).distinct().collect()]


@contextmanager
def working_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """An empty warehouse below the shared checkpoint folder, removed at the end; keep results with ``checkpoint()``."""
    ensure_rdd_checkpoint_dir(spark)
    wh = Warehouse(spark, f"{shared_checkpoint_dir(spark)}/skyledger-warehouse-{uuid4().hex}")
    try:
        yield wh
    finally:
        wh._fs.delete(wh._path(), True)
