"""Key constraint validation for tables whose storage doesn't enforce constraints.

Unique, not-null and foreign key constraints all reduce to one rule: every key in use is defined
exactly once, and no defining row has a null key. One scan of each table and one aggregation
therefore check them all. Partial aggregation before the shuffle makes a hot key as cheap to check
as any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import union_all

_EXAMPLES_IN_MESSAGE = 5


class ConstraintViolation(Exception):
    """Raised for null, duplicate or orphaned keys. A load that raises this publishes nothing."""


@dataclass(frozen=True)
class KeyConstraint:
    """Describes how the rows of a table define or reference one key.

    Attributes:
        constraint: The constraint name, shared by all definitions of and references to the key.
        column: The integer column that holds the key.
        defines: A SQL predicate for the rows that define their key. All other rows reference it.
    """

    constraint: str
    column: str
    defines: str = "true"


ConstrainedTables = Sequence[tuple[DataFrame, Sequence[KeyConstraint]]]


def foreign_key(column: str) -> KeyConstraint:
    """Declare a nullable foreign key that references the key of the same name."""
    return KeyConstraint(column, column, defines="false")


def unique_key(column: str) -> KeyConstraint:
    """Declare a column unique and not null."""
    return KeyConstraint(column, column)


def _constraint_names(tables: ConstrainedTables) -> list[str]:
    return sorted({c.constraint for _, constraints in tables for c in constraints})


def _key_occurrences(tables: ConstrainedTables) -> DataFrame:
    """Unpivot tables to one row per key occurrence; ``number`` indexes ``_constraint_names``."""
    index_of = _constraint_names(tables).index

    def unpivot_keys(df: DataFrame, constraints: Sequence[KeyConstraint]) -> DataFrame:
        values = ", ".join(
            f"{index_of(c.constraint)}, bigint({c.column}), {c.defines}"
            for c in constraints
        )
        return df.selectExpr(
            f"stack({len(constraints)}, {values}) as (number, key_value, defines)"
        )

    return union_all(unpivot_keys(*table) for table in tables).where(
        "defines or key_value is not null"
    )


def judge_keys(tables: ConstrainedTables) -> DataFrame:
    """Validate keys, returning one row per ``constraint`` and ``key_value``.

    Each row has ``n_defined``, ``n_rows`` and ``problem``. ``problem`` is 'null', 'repeated' or
    'undefined', or null if the key is valid.
    """
    problem_expr = """case when key_value is null then 'null' when n_defined > 1 then 'repeated'
        when n_defined = 0 then 'undefined' end"""
    return (
        _key_occurrences(tables)
        .groupBy("number", "key_value")
        .agg(F.expr("count_if(defines) as n_defined"), F.expr("count(*) as n_rows"))
        .withColumn("constraint", F.get(F.lit(_constraint_names(tables)), "number"))
        .selectExpr(
            "`constraint`",
            "key_value",
            "n_defined",
            "n_rows",
            f"{problem_expr} as problem",
        )
    )


def keys_hold(tables: ConstrainedTables) -> bool:
    """Return whether ``judge_keys`` would find no violations.

    Keys are mostly sequential, so they are compared as a bitmap with 64 keys per word. The check
    is still exact, and shuffles up to 64 times fewer rows.
    """
    bit_mask = "shiftleft(1L, int(key_value & 63))"
    bitmap = (
        _key_occurrences(tables)
        .groupBy("number", F.expr("shiftright(key_value, 6) as word"))
        .agg(
            F.expr(f"bit_or({bit_mask}) as used"),
            F.expr(f"bit_or(if(defines, {bit_mask}, 0)) as defined"),
            F.expr("count_if(defines) as n_defined"),
        )
    )
    has_violation = "word is null or used != defined or bit_count(defined) != n_defined"
    return bitmap.where(has_violation).count() == 0


def enforce_constraints(tables: ConstrainedTables) -> None:
    """Raise ``ConstraintViolation``, with a few examples, if any key constraint is violated."""
    if not keys_hold(tables):
        violations = judge_keys(tables).where("problem is not null")
        examples = violations.orderBy("constraint", "key_value").take(
            _EXAMPLES_IN_MESSAGE
        )
        message = "; ".join(
            f"{v.constraint} {v.key_value} is {v.problem}" for v in examples
        )
        raise ConstraintViolation(message)
