"""Inspect Spark's analyzed plan to verify that a query only reads the served tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from orecart.errors import QueryRejected

# Names of the logical plan nodes that only compute rows, with no storage access or side effects.
ALLOWED_PLAN_NODES = frozenset(
    """Aggregate CTERelationDef CTERelationRef Deduplicate Distinct Except Expand Filter Generate GlobalLimit Intersect
    Join LateralJoin LocalLimit LocalRelation Offset OneRowRelation PipeOperator Project Range RebalancePartitions
    Repartition RepartitionByExpression ResolvedHint ResolvedInlineTable Sample Sort SubqueryAlias Union UnionLoop
    UnionLoopRef View Window WithCTE""".split()
)
# Allow only built-in expressions, excluding those that expose file paths or call external code.
BUILT_IN_PACKAGE = "org.apache.spark.sql.catalyst.expressions."
BLOCKED_EXPRESSION_PREFIXES = (
    "CallMethodViaReflection",
    "TryReflect",
    "InputFile",
    "Python",
    "ScalaUDF",
    "UserDefined",
)


def validate_read_only_query(query: DataFrame, tables: Collection[str]) -> None:
    """Raise :class:`QueryRejected` unless ``query`` and its subqueries only read ``tables`` (qualified names)."""
    nodes = [query._jdf.queryExecution().analyzed()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "LogicalRelation":
            _require_served_table(node, {table.lower() for table in tables})
        elif node.nodeName() not in ALLOWED_PLAN_NODES:
            raise QueryRejected(f"{node.nodeName()} is not available to analysts")
        _require_built_in(list(_iter_scala_seq(node.expressions())))
        nodes += [
            *_iter_scala_seq(node.children()),
            *_iter_scala_seq(node.subqueries()),
        ]


def _require_served_table(scan: JavaObject, tables: Collection[str]) -> None:
    table = scan.catalogTable().get() if scan.catalogTable().isDefined() else None
    if (
        table is None
        or f"{table.database()}.{table.identifier().table()}".lower() not in tables
    ):
        raise QueryRejected("only the gold tables and their views can be read")
    if any(
        option != "path"
        for option in _iter_scala_seq(scan.relation().options().keys().toSeq())
    ):
        raise QueryRejected("a table cannot be read with options")
    if scan.output().size() != table.schema().size():
        raise QueryRejected("a table's file metadata is not available to analysts")


def _require_built_in(expressions: list[JavaObject]) -> None:
    while expressions:
        expression = expressions.pop()
        class_name = expression.getClass().getName()
        if not class_name.startswith(BUILT_IN_PACKAGE) or class_name.removeprefix(
            BUILT_IN_PACKAGE
        ).startswith(BLOCKED_EXPRESSION_PREFIXES):
            raise QueryRejected(
                f"{expression.prettyName()} is not available to analysts"
            )
        expressions += _iter_scala_seq(expression.children())


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
