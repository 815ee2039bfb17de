"""Select tables and columns with include and exclude wildcard rules.

A spec is a comma-separated list of rules. A leading ``-`` excludes, ``+`` or
nothing includes. ``t`` means ``%.t``, ``s.t`` is schema and table, ``s.t.c``
adds a column, and the word ``ALL`` is every table. Parts are SQL LIKE
patterns compared without regard to case. An object is selected when some
include rule matches it and no exclude rule does, so rule order never matters.

The parsed rules are a handful of rows; they are broadcast and matched with a
nested-loop join against the catalog, which is one row per table or column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tablewarden.functions.frames import literal_rows


@dataclass(frozen=True)
class Rule:
    include: bool
    schema: str
    table: str
    column: str | None

    @property
    def is_table_rule(self) -> bool:
        return self.column is None or self.column == "%"


RULE_SCHEMA = StructType([
    StructField("include", BooleanType(), False),
    StructField("schema_pattern", StringType(), False),
    StructField("table_pattern", StringType(), False),
    StructField("column_pattern", StringType(), True)])


def parse_spec(spec: str | None) -> list[Rule]:
    """Parse a selection spec; None or blank selects every table."""
    if spec is None or not spec.strip():
        return [Rule(True, "%", "%", None)]
    rules = []
    for raw in spec.split(","):
        token = raw.lstrip()
        if not token:
            continue
        include = True
        if token[0] in "+-":
            include = token[0] == "+"
            token = token[1:]
        if token.upper() == "ALL":
            rules.append(Rule(include, "%", "%", None))
            continue
        parts = token.split(".")
        if len(parts) == 1:
            rules.append(Rule(include, "%", parts[0], None))
        elif len(parts) == 2:
            rules.append(Rule(include, parts[0], parts[1], None))
        elif len(parts) == 3:
            rules.append(Rule(include, parts[0], parts[1], parts[2]))
        else:
            raise ValueError(f"rule {raw.strip()!r} has more than three parts")
    return rules


def _rules_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    rows = [(r.include, r.schema.lower(), r.table.lower(),
             None if r.column is None else r.column.lower()) for r in rules]
    return F.broadcast(literal_rows(spark, rows, RULE_SCHEMA))


def _like(value: str, pattern: str) -> F.Column:
    return F.expr(f"lower({value}) LIKE {pattern}")


def select_tables(catalog: DataFrame, spec: str | None) -> DataFrame:
    """Tables chosen by the table rules of ``spec``: (object_id, schema_name,
    table_name)."""
    rules = [r for r in parse_spec(spec) if r.is_table_rule]
    tables = catalog.select("object_id", "schema_name", "table_name")
    if not rules:
        return tables.limit(0)
    matched = tables.join(_rules_frame(catalog.sparkSession, rules),
                          _like("schema_name", "schema_pattern")
                          & _like("table_name", "table_pattern"))
    return (matched.groupBy("object_id", "schema_name", "table_name")
            .agg(F.max("include").alias("inc"), F.max(~F.col("include")).alias("exc"))
            .filter(F.col("inc") & ~F.col("exc"))
            .select("object_id", "schema_name", "table_name"))


def match_columns(columns: DataFrame, spec: str | None) -> DataFrame:
    """Rows of ``columns`` (object_id, schema_name, table_name, column_name,
    ...) chosen by the column rules of ``spec``; other columns pass through."""
    rules = [r for r in parse_spec(spec) if not r.is_table_rule]
    if not rules:
        return columns.limit(0)
    keys = [c for c in columns.columns]
    matched = columns.join(_rules_frame(columns.sparkSession, rules),
                           _like("schema_name", "schema_pattern")
                           & _like("table_name", "table_pattern")
                           & _like("column_name", "column_pattern"))
    return (matched.groupBy(*keys)
            .agg(F.max("include").alias("inc"), F.max(~F.col("include")).alias("exc"))
            .filter(F.col("inc") & ~F.col("exc")).select(*keys))


def select_columns(catalog: DataFrame, spec: str | None) -> DataFrame:
    """Table columns chosen by the column rules of ``spec``: one row per
    (table, column); a column listed twice counts once."""
    cols = catalog.select("object_id", "schema_name", "table_name",
                          F.explode(F.array_distinct("column_names")).alias("column_name"))
    return match_columns(cols, spec)


SELECT_TABLES_SQL = """
SELECT object_id, schema_name, table_name
FROM table_catalog
WHERE (lower(table_name) LIKE 'fact%')
  AND NOT (lower(schema_name) LIKE 'stg')
"""

SELECT_COLUMNS_SQL = """
SELECT DISTINCT object_id, schema_name, table_name, column_name
FROM (SELECT object_id, schema_name, table_name, unnest(column_names) AS column_name
      FROM table_catalog)
WHERE lower(column_name) LIKE '%key' AND NOT (lower(column_name) LIKE 'datekey')
"""
