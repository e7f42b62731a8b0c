"""Report which XSD rules a record violates.

Spark's validator only reports whether a record is valid. Here, a single traversal collects the
record's values and structural violations. The XSD's simple types become a constant table of facets,
against which Spark expressions check each value. Nearly all values in a rejected record are valid,
so the traversal skips codes, strings and dates that pass a quick regex check.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from itertools import pairwise
from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.functions.xml import apply_arrow_udf
from regmill.functions.xml_trees import get_direct_text, parse_tree
from regmill.schemas.lexical import LEXICAL_FORMS, XML_WHITESPACE
from regmill.schemas.paths import ATTRIBUTE_PREFIX, sql_text
from regmill.schemas.xsd import Declaration, SimpleType, parse_xsd

# The message for each kind of violation, shown after the path.
VIOLATION_MESSAGES = {
    "unknown": "is not allowed here",
    "missing": "is required but missing",
    "choice": "must hold exactly one of its alternatives",
    "type": "is not a value of its type",
    "pattern": "does not match its pattern",
    "enumeration": "is not one of the allowed codes",
    "length": "is too short or too long",
    "digits": "has too many digits",
    "range": "is out of range",
    "order": "is out of order or repeated",
    "text": "must not hold text",
}
LAYOUT_VIOLATIONS = ("order", "text")

_LAYOUT_CACHE_SIZE = 20_000
# Letters, digits, character classes and repeat counts, which mean the same in every regex dialect.
_SIMPLE_PATTERN = r"(?a)(?:(?:\w|\[(?:\w(?:-\w)?)+\])(?:\{\d+(?:,\d+)?\})?)+"
_PRIMITIVE_TYPES = ("string", "boolean", "date", "dateTime", "time")
_NODES_TYPE = "array<struct<path string, violation string, value string, rule_no int>>"
_RULES = """array<struct<
    base string, patterns array<string>, enumeration array<string>,
    min_length int, max_length int, total_digits int, fraction_digits int,
    bounds array<struct<value string, forbidden array<int>>>
>>"""

# The comparison results that violate each bound: -1 (below), 0 (equal) or 1 (above).
_BOUND_VIOLATION_ORDERS = {
    "minInclusive": [-1],
    "minExclusive": [-1, 0],
    "maxInclusive": [1],
    "maxExclusive": [0, 1],
}

# Conditions on a `node` with its `text` and `rule`. Leading zeros and trailing fractional zeros do
# not count as digits. Numbers compare as doubles to cover any magnitude; decimals break ties.
_INTEGER_DIGITS = "length(regexp_extract(node.text, '^[+-]?0*([0-9]*)'))"
_FRACTION_DIGITS = "length(regexp_extract(node.text, '[.]([0-9]*[1-9])'))"
_COMPARISON = " ".join(
    f"WHEN try_cast(node.text AS {sql_type}) {operator} try_cast(bound.value AS {sql_type}) THEN {sign}"
    for sql_type in ("double", "decimal(38,19)", "timestamp")
    for operator, sign in (("<", -1), (">", 1))
)
_FACET_CHECKS = {
    "pattern": "exists(node.rule.patterns, pattern -> node.text NOT RLIKE pattern)",
    "enumeration": "NOT array_contains(node.rule.enumeration, node.text)",
    "length": """node.rule.min_length > length(node.text)
        OR node.rule.max_length < length(node.text)""",
    "digits": f"""node.rule.fraction_digits < {_FRACTION_DIGITS}
        OR node.rule.total_digits < {_INTEGER_DIGITS} + {_FRACTION_DIGITS}""",
    "range": f"""exists(node.rule.bounds,
        bound -> array_contains(bound.forbidden, CASE {_COMPARISON} ELSE 0 END))""",
}


def with_violations(df: DataFrame, raw_xml: Column, xsd: str) -> DataFrame:
    """Add the `fault` of a `text` that is not well-formed, or else its `violations`.

    Each is a struct of path, violation and value. Both come from a single parse.
    """
    root = parse_xsd(xsd)
    rule_indexes: dict[str, int] = {}
    rule_index_by_path = {
        path: rule_indexes.setdefault(
            _build_rule_json(declaration.text), len(rule_indexes)
        )
        for path, declaration in root.walk()
        if declaration.text
    }
    walk_result = apply_arrow_udf(
        _ValidationSqlBuilder(root, rule_index_by_path).examine,
        f"fault string, nodes {_NODES_TYPE}",
        raw_xml,
    )
    violations = F.expr(_violations_sql("_walk.nodes", f"[{','.join(rule_indexes)}]"))
    result_columns = {"fault": F.col("_walk.fault"), "violations": violations}
    return df.withColumn("_walk", walk_result).withColumns(result_columns).drop("_walk")


def explain_violations(column: str) -> Column:
    """Format the violations in `column` as one readable line, or '' if there are none."""
    branches = " ".join(
        f"WHEN '{kind}' THEN '{message}'"
        for kind, message in VIOLATION_MESSAGES.items()
    )
    value_sql = "concat('(\"', found.value, '\")')"
    message_sql = (
        f"concat_ws(' ', found.path, {value_sql}, CASE found.violation {branches} END)"
    )
    return F.expr(
        f"array_join(array_distinct(transform({column}, found -> {message_sql})), '; ')"
    )


class _ValidationSqlBuilder:
    """Collects a record's structural violations and the values to check, with their rule indexes."""

    def __init__(self, root: Declaration, rule_index_by_path: dict[str, int]):
        self._declarations = dict(root.walk())
        self._rule_of_path = rule_index_by_path
        self._sound_values = {
            path: _sound_values(self._declarations[path].text)
            for path in rule_index_by_path
        }
        self._sound_layouts: set[tuple[str, ...]] = set()

    def examine(self, raw_xml: str) -> tuple[str | None, list[tuple] | None]:
        try:
            return None, self._nodes(parse_tree(raw_xml))
        except expat.ExpatError as error:
            return str(error), None

    def _nodes(self, root: ET.Element) -> list[tuple]:
        nodes = (
            []
            if root.tag in self._declarations
            else [(root.tag, "unknown", None, None)]
        )
        queue = [(root.tag, root)]
        for path, element in queue:
            declaration = self._declarations.get(path)
            if declaration is None or declaration.is_open:
                continue
            text = get_direct_text(element) if len(element) else element.text or ""
            if declaration.text:
                if not self._sound_values[path].fullmatch(text):
                    nodes.append((path, None, text, self._rule_of_path[path]))
            elif text.strip(XML_WHITESPACE):
                nodes.append((path, "text", None, None))
            for name, value in element.items():
                ET.SubElement(element, ATTRIBUTE_PREFIX + name).text = value
            if not (children := element[:]) and not (
                declaration.members or declaration.choices
            ):
                continue
            child_names = [child.tag for child in children]
            queue += [(f"{path}.{child.tag}", child) for child in children]
            if (path, *child_names) not in self._sound_layouts:
                nodes += self._check_layout(path, declaration, child_names)
        return nodes

    def _check_layout(
        self, path: str, declaration: Declaration, child_names: list[str]
    ) -> list[tuple]:
        violations = list(_find_structure_violations(declaration, child_names))
        if not violations and len(self._sound_layouts) < _LAYOUT_CACHE_SIZE:
            self._sound_layouts.add((path, *child_names))
        return [
            (path + suffix, violation, None, None) for suffix, violation in violations
        ]


def _find_structure_violations(
    declaration: Declaration, child_names: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (path suffix, violation) for each structural error in an element's children."""
    members = {member.name: member for member in declaration.members}
    positions = {name: position for position, name in enumerate(members)}
    yield from ((f".{name}", "unknown") for name in child_names if name not in members)
    for name, member in members.items():
        if member.required and name not in child_names:
            yield f".{name}", "missing"
    for choice in declaration.choices:
        present_count = len(set(choice.branches) & set(child_names))
        if present_count > 1 or (choice.required and not present_count):
            yield "", "choice"
    elements = (
        name
        for name in child_names
        if name in members and not name.startswith(ATTRIBUTE_PREFIX)
    )
    for previous, name in pairwise(elements):
        is_out_of_order = (
            declaration.is_ordered and positions[name] < positions[previous]
        )
        if is_out_of_order or (name == previous and not members[name].repeats):
            yield f".{name}", "order"


def _sound_values(simple_type: SimpleType) -> re.Pattern[str]:
    """Compile a regex matching only valid values, or nothing if the type's rules are too complex."""
    length_patterns = {"length": ".{%d}", "minLength": ".{%d,}", "maxLength": ".{0,%d}"}
    is_supported = (
        simple_type.base in _PRIMITIVE_TYPES
        and all(
            name in length_patterns and 0 <= int(size) < 2**31
            for name, size in simple_type.facets.items()
        )
        and all(
            re.fullmatch(_SIMPLE_PATTERN, pattern) for pattern in simple_type.patterns
        )
    )
    if not is_supported:
        return re.compile("(?!)")
    patterns = [
        *simple_type.patterns,
        *(
            length_patterns[name] % int(size)
            for name, size in simple_type.facets.items()
        ),
    ]
    if simple_type.enumeration:
        patterns.append("|".join(map(re.escape, simple_type.enumeration)))
    lookaheads = "".join(rf"(?=(?:{pattern})\Z)" for pattern in patterns)
    return re.compile(lookaheads + LEXICAL_FORMS.get(simple_type.base, ".*"), re.DOTALL)


def _build_rule_json(simple_type: SimpleType) -> str:
    def get_int_facet(*names: str) -> int | None:
        return next(
            (
                int(simple_type.facets[name])
                for name in names
                if name in simple_type.facets
            ),
            None,
        )

    rule = {
        "base": simple_type.base,
        "patterns": [_to_java_regex(pattern) for pattern in simple_type.patterns],
        "enumeration": simple_type.enumeration,
        "min_length": get_int_facet("length", "minLength"),
        "max_length": get_int_facet("length", "maxLength"),
        "total_digits": get_int_facet("totalDigits"),
        "fraction_digits": get_int_facet("fractionDigits"),
        "bounds": [
            {"value": simple_type.facets[facet], "forbidden": forbidden}
            for facet, forbidden in _BOUND_VIOLATION_ORDERS.items()
            if facet in simple_type.facets
        ],
    }
    return json.dumps(
        {name: value for name, value in rule.items() if value not in (None, [])}
    )


def _to_java_regex(pattern: str) -> str:
    """Convert an XSD pattern, which is implicitly anchored and treats ^ and $ as literals."""
    escaped = re.sub(
        r"\\.|\[(?:\\.|[^\]])*\]|([$^])",
        lambda match: f"\\{match[1]}" if match[1] else match[0],
        pattern,
    )
    return rf"\A(?:{escaped})\z"


def _violations_sql(nodes_column: str, rules_json: str) -> str:
    """Build SQL that checks each node against its rule. Only string values keep their whitespace."""
    rules = f"from_json({sql_text(rules_json)}, {sql_text(_RULES)})"
    nodes_with_rules = f"transform({nodes_column}, found -> struct(found, {rules}[found.rule_no] AS rule))"
    trimmed = f"btrim(node.found.value, {sql_text(XML_WHITESPACE)})"
    text = f"if(node.rule.base = 'string', node.found.value, {trimmed})"
    nodes = f"transform({nodes_with_rules}, node -> struct(node.found, node.rule, {text} AS text))"
    facet_checks = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in _FACET_CHECKS.items()
    )
    violation_kinds = f"""CASE
        WHEN node.found.violation IS NOT NULL THEN array(node.found.violation)
        WHEN NOT {_build_type_check_sql()} THEN array('type')
        ELSE array_compact(array({facet_checks}))
    END"""
    violation_struct = "struct(node.found.path, violation, node.found.value)"
    return f"flatten(transform({nodes}, node -> transform({violation_kinds}, violation -> {violation_struct})))"


def _build_type_check_sql() -> str:
    branches = ["WHEN 'string' THEN true"]
    for type_name, pattern in LEXICAL_FORMS.items():
        range_check = (
            f" AND try_cast(node.text AS {type_name}) IS NOT NULL"
            if type_name in ("int", "long")
            else ""
        )
        branches.append(
            f"WHEN '{type_name}' THEN node.text RLIKE {sql_text(_to_java_regex(pattern))}{range_check}"
        )
    return f"CASE node.rule.base {' '.join(branches)} ELSE true END"
