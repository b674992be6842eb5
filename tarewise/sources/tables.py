"""Reading the weighbridge tables with their declared schemas.

Every table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files). Reads are lazy: filters and column choices made later reach
the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarewise.sources.schemas import SCHEMAS

FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise unless every declared column is stored, with the declared type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


# Files whose footers were read, by name, time of change and size, and the columns that each form of footer means.
_footers: dict[tuple[str, int, int], str] = {}
_columns: dict[str, StructType] = {}


def _files(spark: SparkSession, path: str) -> list:
    """The status of every data file of a table."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root, listed, found = len(fs.makeQualified(table).toString()), fs.listFiles(table, True), []
    while listed.hasNext():
        status = listed.next()
        # As Spark does, pass over marker and hidden files and folders.
        if not re.search(r"/[_.][^/=]*(/|$)", status.getPath().toString()[root:]):
            found.append(status)
    return found


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The names of every data file of a table, in order."""
    return sorted(status.getPath().toString() for status in _files(spark, path))


def check_table(spark: SparkSession, path: str, name: str, declared: StructType) -> None:
    """Raise unless every file of a table stores every declared column with the declared type.

    Only footers are read, each once as long as its file stays the same.
    """
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def footer(status) -> tuple[str, str]:
        file = status.getPath().toString()
        key = (file, status.getModificationTime(), status.getLen())
        if key not in _footers:
            reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromStatus(status, conf))
            try:
                _footers[key] = reader.getFileMetaData().getSchema().toString()
            finally:
                reader.close()
        return _footers[key], file

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        forms = dict(pool.map(footer, _files(spark, path)))
    for form, file in forms.items():
        if form not in _columns:
            _columns[form] = spark.read.parquet(file).schema
        check_schema(name, _columns[form], declared)


def scan_table(spark: SparkSession, data_dir: str, name: str, *, verify: bool = True) -> DataFrame:
    """Read one base table with its fixed schema.

    With ``verify`` the schema of each stored file (from its footer, no data read)
    is compared with the declared one first, so a column that is renamed, retyped or
    missing in any file fails loudly instead of reading back as NULL.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if verify:
        check_table(spark, path, name, declared)
    return spark.read.schema(declared).parquet(path)


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as stored, duplicates included, under the declared schema."""
    return scan_table(spark, data_dir, "readings")


class Tables:
    """Lazy access to all base tables of one data folder: ``Tables(spark, d).weighings``."""

    def __init__(self, spark: SparkSession, data_dir: str, verify: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self._verify = verify
        self._cache: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.data_dir, name, verify=self._verify)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose ``name`` table is replaced, e.g. settings after a write."""
        other = Tables(self.spark, self.data_dir, self._verify)
        other._replaced = {**self._replaced, name: df}
        other._cache = {**self._cache, **other._replaced}
        return other

    def reopened(self) -> "Tables":
        """The same tables with their files listed anew; replaced tables stay replaced."""
        other = Tables(self.spark, self.data_dir, self._verify)
        other._replaced = self._replaced
        other._cache = dict(self._replaced)
        return other
