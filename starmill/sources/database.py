"""JDBC source and sink for relational databases.

Each task commits its own rows, and Spark may retry a task after it has committed. Tasks therefore
write to a temporary table instead of the target. That table is deduplicated by a stable row ID and
then copied to the target in a single transaction, so readers see either the old or the new rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from starmill.filesystem import qualify_path
from starmill.schemas import Schema
from starmill.scratch import scratch_folder
from starmill.session import is_local_mode

URL_SETTING = "spark.starmill.database.url"


class IncompleteExportError(Exception):
    """The rows in the database do not match those exported. The target tables are unchanged."""


@dataclass(frozen=True)
class DatabaseTable:
    """The definition of a database table.

    Attributes:
        name: The table name, optionally schema-qualified.
        schema: Its columns. The first must be an integer and is used to partition reads.
        widths: Maximum lengths of string columns; unlisted columns have no limit.
        constraints: Clauses such as ``primary key ({id})``, with column names in braces.
    """

    name: str
    schema: Schema
    widths: Mapping[str, int] = field(default_factory=dict)
    constraints: Sequence[str] = ()


class Transaction:
    """Runs SQL statements directly in the database within a single transaction."""

    def __init__(
        self, spark: SparkSession, connection: JavaObject, dialect: JavaObject
    ) -> None:
        self._connection = connection
        self._quoted = dialect.quoteIdentifier
        jdbc_type = dialect.getJDBCType(spark._jsparkSession.parseDataType('"string"'))
        self._long_text = (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else "text"
        )

    def execute(self, sql: str) -> None:
        """Run a statement that returns no rows."""
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def first_row(self, table: DatabaseTable, *exprs: str) -> list[str | None] | None:
        """Select ``exprs`` and return the first row as strings, or ``None`` if there are no rows.

        Column names in ``exprs`` are written in braces.
        """
        sql = f"select {', '.join(self._with_names(table, e) for e in exprs)} from {table.name}"
        with closing(self._connection.createStatement()) as statement:
            rows = statement.executeQuery(sql)
            return (
                [rows.getString(i + 1) for i in range(len(exprs))]
                if rows.next()
                else None
            )

    def widths(self, table: DatabaseTable) -> dict[str, int]:
        """Return the maximum lengths of a table's string columns, as reported by the database."""
        with closing(self._connection.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"select * from {table.name} where 1 = 0"
            ).getMetaData()
            return {
                metadata.getColumnName(i): metadata.getPrecision(i)
                for i in range(1, metadata.getColumnCount() + 1)
                if "char" in metadata.getColumnTypeName(i).lower()
            }

    def create_if_absent(self, table: DatabaseTable) -> None:
        """Create a table and its database schema if they do not exist."""
        metadata = self._connection.getMetaData()
        identifier = (
            table.name.upper()
            if metadata.storesUpperCaseIdentifiers()
            else table.name.lower()
        )
        namespace, _, name = identifier.rpartition(".")
        with closing(
            metadata.getTables(None, namespace or None, name, None)
        ) as result_set:
            if result_set.next():
                return
        with closing(metadata.getSchemas(None, namespace)) as result_set:
            namespace_missing = namespace and not result_set.next()
        if namespace_missing:
            self.execute(f"create schema {namespace}")
        type_mapping = {"string": self._long_text, "timestamp_ntz": "timestamp"}
        sql_types = {
            column: type_mapping.get(dtype, dtype)
            for column, dtype in table.schema.items()
        }
        sql_types |= {
            column: f"varchar({width})" for column, width in table.widths.items()
        }
        definitions = [
            f"{self._quoted(column)} {dtype}" for column, dtype in sql_types.items()
        ]
        definitions += [
            self._with_names(table, constraint) for constraint in table.constraints
        ]
        self.execute(f"create table {table.name} ({', '.join(definitions)})")

    def clear(self, table: DatabaseTable) -> None:
        """Delete all rows from a table."""
        self.execute(f"delete from {table.name}")

    def insert(self, table: DatabaseTable, temp_table: DatabaseTable) -> None:
        """Insert all rows of ``temp_table`` into ``table``."""
        self._make_room(table, temp_table)
        columns = ", ".join(map(self._quoted, table.schema))
        self.execute(
            f"insert into {table.name} ({columns}) select {columns} from {temp_table.name}"
        )

    def delete_matching(
        self, table: DatabaseTable, temp_table: DatabaseTable, key: str
    ) -> None:
        """Delete the rows of ``table`` whose key appears in ``temp_table``."""
        key = self._quoted(key)
        self.execute(
            f"delete from {table.name} where {key} in (select {key} from {temp_table.name})"
        )

    def drop_repeats(self, temp_table: DatabaseTable) -> None:
        """Deduplicate ``temp_table`` by row ID, keeping the earliest attempt."""
        row_id = self._quoted("row_id")
        attempt = self._quoted("attempt")
        self.execute(
            f"create index rows_{uuid4().hex[:12]} on {temp_table.name} ({row_id}, {attempt})"
        )
        self.execute(
            f"""delete from {temp_table.name} where exists (select 1 from {temp_table.name} other
            where other.{row_id} = {temp_table.name}.{row_id} and other.{attempt} < {temp_table.name}.{attempt})"""
        )

    def _make_room(self, table: DatabaseTable, temp_table: DatabaseTable) -> None:
        """Widen varchar columns as needed so that incoming values are never truncated.

        Derby counts some characters twice, so a value within the declared limit may not fit.
        """
        widths = {
            name: width
            for name, width in self.widths(table).items()
            if name in table.widths
        }
        max_lengths = self.first_row(
            temp_table, *[f"max(length({{{name}}}))" for name in widths], "count(*)"
        )
        for (name, width), required_width in zip(widths.items(), max_lengths):
            if int(required_width or 0) > width:
                alter_clause = (
                    f"{self._quoted(name)} set data type varchar({required_width})"
                )
                self.execute(f"alter table {table.name} alter column {alter_clause}")

    def _with_names(self, table: DatabaseTable, sql: str) -> str:
        return sql.format_map({column: self._quoted(column) for column in table.schema})


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings.

    Attributes:
        url: The JDBC URL.
        properties: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: The maximum number of concurrent connections from tasks.
        rows_per_insert: The JDBC batch size for inserts.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_insert: int = 1000

    @classmethod
    def of_session(cls, spark: SparkSession) -> DatabaseConfig:
        """Build a config from ``URL_SETTING``.

        In local mode, fall back to a private embedded Derby database if it is not set.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(url)
        scheme, _, folder = qualify_path(
            spark, scratch_folder(spark, "database")
        ).partition(":")
        if not (is_local_mode(spark) and scheme == "file"):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        # Derby would otherwise leave its log in the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/log"
        )
        return cls(f"jdbc:derby:{folder}/derby;create=true")

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.url)
        settings = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", settings
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(spark, connection, dialect)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def side_table(
        self, table: DatabaseTable, df: DataFrame
    ) -> Iterator[DatabaseTable]:
        """Yield a temporary table that holds each row of ``df`` exactly once, and drop it on exit.

        ``df`` must be read directly from files, so that a retried task assigns the same row IDs.

        Raises:
            IncompleteExportError: If rows are missing from the temporary table.
        """
        spark = df.sparkSession
        name = f"{table.name}_{uuid4().hex[:12]}"
        temp_table = DatabaseTable(
            name, table.schema | {"row_id": "bigint", "attempt": "bigint"}
        )
        rows_with_ids = df.selectExpr(
            *table.schema,
            "monotonically_increasing_id() as row_id",
            "bigint(java_method('java.lang.System', 'nanoTime')) as attempt",
        )
        with self.transaction(spark) as transaction:
            transaction.create_if_absent(temp_table)
        try:
            self.append(temp_table.name, rows_with_ids)
            expected_count = [str(df.count())]
            with self.transaction(spark) as transaction:
                if (
                    actual_count := transaction.first_row(temp_table, "count(*)")
                ) != expected_count:
                    transaction.drop_repeats(temp_table)
                    actual_count = transaction.first_row(temp_table, "count(*)")
            if actual_count != expected_count:
                raise IncompleteExportError(
                    f"{actual_count[0]} of {expected_count[0]} rows arrived for {table.name}"
                )
            yield temp_table
        finally:
            with self.transaction(spark) as transaction:
                transaction.execute(f"drop table {temp_table.name}")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table from the executors, with at-least-once semantics."""
        (
            df.write.option("batchsize", self.rows_per_insert)
            .option("numPartitions", self.connections)
            .jdbc(self.url, table, "append", dict(self.properties))
        )

    def replace_rows(
        self, spark: SparkSession, exports: Sequence[tuple[DatabaseTable, DataFrame]]
    ) -> None:
        """Overwrite the rows of the given tables in a single transaction.

        Missing tables are created; existing tables are not dropped.
        """
        with ExitStack() as stack:
            temp_tables = [
                stack.enter_context(self.side_table(*export)) for export in exports
            ]
            with self.transaction(spark) as transaction:
                for (table, _), temp_table in zip(exports, temp_tables):
                    transaction.create_if_absent(table)
                    transaction.clear(table)
                    transaction.insert(table, temp_table)

    def read(self, spark: SparkSession, table: DatabaseTable) -> DataFrame:
        """Read a whole table in parallel, range-partitioned on its first column."""
        partition_column = next(iter(table.schema))
        with self.transaction(spark) as transaction:
            bounds = transaction.first_row(
                table, f"min({{{partition_column}}})", f"max({{{partition_column}}})"
            )
        lower, upper = (int(bound or 0) for bound in bounds)
        return spark.read.options(fetchsize=10_000, preferTimestampNTZ=True).jdbc(
            self.url,
            table.name,
            partition_column,
            lower,
            upper,
            self.connections,
            None,
            dict(self.properties),
        )
