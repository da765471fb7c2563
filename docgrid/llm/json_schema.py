"""Validate JSON values against JSON schemas stored as data, using only built-in Spark functions.

Each schema is compiled once into a map from subschema JSON pointer to typed rules. Validation traverses the
value and looks up the rules, which avoids parsing the schema for every row and supports recursive references.
"""

from collections.abc import Callable
from operator import ge, gt, le, lt, ne

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    log2,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    position,
    regexp_count,
    replace,
    reverse,
    sequence,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_mod,
    try_parse_json,
    try_reflect,
    try_url_decode,
    try_variant_get,
    when,
    xxhash64,
)

from docgrid.llm.columns import let, names_of_true

_MEMBERS = "map<string, variant>"
_ITEMS = "array<variant>"
_EXACT_NUMBER = "decimal(38, 18)"
_NODES_TYPE = "array<struct<path: string, value: variant, pointer: string, trial: bigint, applied: array<string>>>"
_ERRORS_TYPE = "array<struct<trial: bigint, text: string>>"
_NO_BRANCH_ID = 0

# Value and size bounds by JSON type. Each keyword maps to the comparison that indicates a violation.
_BOUNDS = {
    "number": {
        "minimum": lt,
        "maximum": gt,
        "exclusiveMinimum": le,
        "exclusiveMaximum": ge,
    },
    "string": {"minLength": lt, "maxLength": gt},
    "array": {"minItems": lt, "maxItems": gt},
    "object": {"minProperties": lt, "maxProperties": gt},
}

# Keywords that test a value against alternatives. Each is violated when comparison(matching branch count, 1) is true.
_CHOICE_KEYWORDS = {"anyOf": lt, "oneOf": ne, "not": ge}
_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf", "prefixItems")


def _get_variant_field(value: Column, path: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, path, data_type)


def parse_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser stops after the first value, so wrap the text in an array with a sentinel to detect trailing content.
    """
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )
    return let(
        wrapped,
        lambda pair: when(
            _get_variant_field(pair, "$[1]", "bigint") == xxhash64(text),
            _get_variant_field(pair, "$[0]"),
        ),
    )


def _make_node(
    path: Column,
    value: Column,
    pointer: Column,
    branch_id: Column | int = _NO_BRANCH_ID,
    applied: Column | None = None,
) -> Column:
    """Build a traversal node from a JSON value, its path and the pointer to its subschema.

    An error inside an alternative fails only that `branch_id`. `applied` lists the branches already expanded for this value.
    """
    applied = (
        (F.array() if applied is None else applied)
        .cast("array<string>")
        .alias("applied")
    )
    branch_id = lit(branch_id).cast("bigint").alias("trial")
    return struct(
        path.alias("path"),
        value.alias("value"),
        pointer.alias("pointer"),
        branch_id,
        applied,
    )


def _walk(
    value: Column,
    get_children: Callable[[Column], Column],
    steps_per_level: Column | int = 1,
) -> Column:
    """Return the root node and all nodes reachable through `get_children`, in breadth-first order."""

    def expand_level(state: Column, _: Column) -> Column:
        next_level = flatten(
            transform(state["pending"], lambda node: get_children(node))
        ).alias("pending")
        seen = concat(state["seen"], state["pending"]).alias("seen")
        return when(size(state["pending"]) > 0, struct(next_level, seen)).otherwise(
            state
        )

    # The number of opening brackets is an upper bound on the nesting depth.
    steps = sequence(
        lit(1), (regexp_count(to_json(value), lit(r"[{\[]")) + 1) * steps_per_level
    )
    initial = struct(F.array(_make_node(lit("$"), value, lit("#"))), F.array())
    return aggregate(
        steps,
        initial.cast(f"struct<pending: {_NODES_TYPE}, seen: {_NODES_TYPE}>"),
        expand_level,
    )["seen"]


def _subschema_pointer(
    pointer: Column, keyword: str, name: Column | None = None
) -> Column:
    """Build the JSON pointer (RFC 6901) to a keyword's subschema, or to its entry under `name`."""
    escaped = (
        []
        if name is None
        else [replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))]
    )
    return concat_ws("/", pointer, lit(keyword), *escaped)


def _indexed_subschemas(node: Column, keyword: str) -> Column:
    """Return a node for each subschema in a keyword's array, or null if there is no such array."""

    def make_subschema_node(item: Column, index: Column) -> Column:
        return _make_node(
            node["path"],
            item,
            _subschema_pointer(node["pointer"], keyword, index.cast("string")),
        )

    return transform(
        _get_variant_field(node["value"], f"$.{keyword}", _ITEMS), make_subschema_node
    )


def _concat_non_null_arrays(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return concat(*(coalesce(array, F.array()) for array in arrays))


def _subschemas(node: Column) -> Column:
    path = node["path"]
    schema = node["value"]
    pointer = node["pointer"]

    def get_named_subschemas(keyword: str) -> Column:
        entries = map_entries(_get_variant_field(schema, f"$['{keyword}']", _MEMBERS))
        return transform(
            entries,
            lambda entry: _make_node(
                path, entry["value"], _subschema_pointer(pointer, keyword, entry["key"])
            ),
        )

    def get_single_subschema(keyword: str) -> Column:
        return F.array(
            _make_node(
                path,
                _get_variant_field(schema, f"$.{keyword}"),
                _subschema_pointer(pointer, keyword),
            )
        )

    children = _concat_non_null_arrays(
        *map(get_named_subschemas, ("properties", "$defs", "definitions")),
        *map(get_single_subschema, ("additionalProperties", "items", "not")),
        *(_indexed_subschemas(node, keyword) for keyword in _LIST_KEYWORDS),
    )
    return F.filter(children, lambda child: child["value"].isNotNull())


def _extract_rules(node: Column) -> Column:
    """Extract a subschema's keywords as typed fields, null where absent. `enum` and `const` values are canonical JSON."""
    schema, pointer = node["value"], node["pointer"]
    properties = _get_variant_field(schema, "$.properties", _MEMBERS)
    rules = {
        "forbidden": to_json(schema) == "false",
        "ref": try_url_decode(
            replace(
                _get_variant_field(schema, "$['$ref']", "string"), lit("+"), lit("%2B")
            )
        ),
        "types": coalesce(
            _get_variant_field(schema, "$.type", "array<string>"),
            F.array(_get_variant_field(schema, "$.type", "string")),
        ),
        "enum": transform(
            _get_variant_field(schema, "$.enum", _ITEMS), lambda choice: to_json(choice)
        ),
        "const": to_json(_get_variant_field(schema, "$.const")),
        "pattern": _get_variant_field(schema, "$.pattern", "string"),
        "multipleOf": _get_variant_field(schema, "$.multipleOf", _EXACT_NUMBER),
        "uniqueItems": _get_variant_field(
            schema, "$.uniqueItems", "boolean"
        ).eqNullSafe(True),
        "not": when(
            _get_variant_field(schema, "$.not").isNotNull(),
            F.array(_subschema_pointer(pointer, "not")),
        ),
        "required": _get_variant_field(schema, "$.required", "array<string>"),
        "properties": transform_values(
            properties, lambda name, _: _subschema_pointer(pointer, "properties", name)
        ),
    }
    for keyword in ("additionalProperties", "items"):
        rules[keyword] = when(
            _get_variant_field(schema, f"$.{keyword}").isNotNull(),
            _subschema_pointer(pointer, keyword),
        )
    rules |= {
        keyword: _get_variant_field(schema, f"$.{keyword}", "double")
        for bounds in _BOUNDS.values()
        for keyword in bounds
    }
    rules |= {
        keyword: _indexed_subschemas(node, keyword)["pointer"]
        for keyword in _LIST_KEYWORDS
    }
    branches = _concat_non_null_arrays(
        *(rules[keyword] for keyword in ("allOf", *_CHOICE_KEYWORDS))
    )
    rules["branches"] = let(
        branches, lambda pointers: when(size(pointers) > 0, pointers)
    )
    return struct(*(rule.alias(name) for name, rule in rules.items()))


def compile_schema_rules(schema: Column) -> Column:
    """Compile a schema variant into the rule map used by `find_violations`. Return null for a null schema.

    As in draft 7, a `$ref` replaces the subschema's rules with those of its target.
    """

    def resolve_refs_once(rules: Column, _: Column) -> Column:
        return transform_values(
            rules,
            lambda _, node_rules: coalesce(
                try_element_at(rules, node_rules["ref"]), node_rules
            ),
        )

    def resolve_refs(rules: Column) -> Column:
        # Pointer jumping: each iteration halves the length of every reference chain.
        return aggregate(
            sequence(lit(0), log2(size(rules)).cast("int")), rules, resolve_refs_once
        )

    entries = transform(
        _walk(schema, _subschemas),
        lambda node: struct(node["pointer"], _extract_rules(node)),
    )
    return let(map_from_entries(entries), resolve_refs)


def _json_type(json: Column) -> Column:
    """Infer the type of a serialized JSON value from its first character."""
    type_names = lit(
        ["number", "object", "array", "string", "boolean", "boolean", "null"]
    )
    return type_names[position(left(json, lit(1)), lit('{["tfn'))]


def _safe_rlike(text: Column, pattern: Column) -> Column:
    """Match like `rlike`, but return false instead of failing the job on a malformed pattern or stack overflow."""
    replace_first = lit("org.apache.commons.lang3.RegExUtils"), lit("replaceFirst")
    return coalesce(
        try_reflect(*replace_first, text, pattern, lit("$0!")) != text, lit(False)
    )


def _make_errors(node: Column, suffixes: Column) -> Column:
    """Build (trial, text) error structs by appending each message suffix to the node's path."""
    branch_id = node["trial"].alias("trial")
    return transform(
        suffixes,
        lambda suffix: struct(branch_id, concat(node["path"], suffix).alias("text")),
    )


def _failed_keywords(checks: dict[str, Column]) -> Column:
    return names_of_true(
        **{f": {keyword}": is_violated for keyword, is_violated in checks.items()}
    )


def _local_errors(node: Column) -> Column:
    """Return a node's validation errors, excluding those of its members, items and branches."""
    value, json, rules = (node[name] for name in ("value", "json", "rules"))
    json_type = _json_type(json)
    members = _get_variant_field(value, "$", _MEMBERS)
    items = _get_variant_field(value, "$", _ITEMS)
    text = _get_variant_field(value, "$", "string")
    remainder = try_mod(
        _get_variant_field(value, "$", _EXACT_NUMBER), rules["multipleOf"]
    )
    sizes = {
        "number": _get_variant_field(value, "$", "double"),
        "string": length(text),
        "array": size(items),
        "object": size(members),
    }
    is_allowed_integer = (
        (json_type == "number")
        & array_contains(rules["types"], "integer")
        & (sizes["number"] % 1 == 0)
    )
    n_distinct = size(array_distinct(transform(items, lambda item: to_json(item))))
    checks = {
        "unexpected": rules["forbidden"],
        "$ref": rules["ref"].isNotNull(),
        "type": ~array_contains(rules["types"], json_type) & ~is_allowed_integer,
        "enum": ~array_contains(rules["enum"], json),
        "const": rules["const"] != json,
        "pattern": rules["pattern"].isNotNull()
        & (json_type == "string")
        & ~_safe_rlike(text, rules["pattern"]),
        "multipleOf": rules["multipleOf"].isNotNull()
        & (json_type == "number")
        & (remainder != 0),
        "uniqueItems": rules["uniqueItems"] & (n_distinct < sizes["array"]),
    }
    for bounded_type, bounds in _BOUNDS.items():
        for keyword, violates in bounds.items():
            checks[keyword] = (
                rules[keyword].isNotNull()
                & (json_type == bounded_type)
                & violates(sizes[bounded_type], rules[keyword])
            )
    missing_keys = array_except(array_compact(rules["required"]), map_keys(members))
    required_errors = transform(
        missing_keys, lambda name: concat(lit("."), name, lit(": required"))
    )
    return _make_errors(
        node, _concat_non_null_arrays(_failed_keywords(checks), required_errors)
    )


def _branch_id(node: Column, pointer: Column) -> Column:
    """Hash the subschema pointer and value into a branch id. These two inputs fully determine the branch's result."""
    return xxhash64(pointer, to_json(node["value"]))


def _with_choice_errors(faults: Column, node: Column) -> Column:
    """Append the node's anyOf/oneOf/not errors to `faults`, which must already contain all errors from its branches."""

    def count_matches(alternatives: Column) -> Column:
        branch_ids = transform(alternatives, lambda pointer: _branch_id(node, pointer))
        return array_size(
            F.filter(
                branch_ids,
                lambda branch_id: ~array_contains(faults["trial"], branch_id),
            )
        )

    checks = {
        keyword: violates(count_matches(node["rules"][keyword]), 1)
        for keyword, violates in _CHOICE_KEYWORDS.items()
    }
    return concat(faults, _make_errors(node, _failed_keywords(checks)))


def _branch_nodes(node: Column, rules: Column) -> Column:
    """Pair the node's value with each allOf/anyOf/oneOf/not subschema, skipping already applied ones to avoid cycles."""

    def make_branch_node(pointer: Column) -> Column:
        branch_id = when(
            array_contains(rules["allOf"], pointer), node["trial"]
        ).otherwise(_branch_id(node, pointer))
        return _make_node(
            node["path"],
            node["value"],
            pointer,
            branch_id,
            concat(node["applied"], rules["branches"]),
        )

    return transform(array_except(rules["branches"], node["applied"]), make_branch_node)


def _child_nodes(node: Column, rules: Column) -> Column:
    """Return nodes for the object members or array items that have an applicable subschema."""
    path = node["path"]
    value = node["value"]
    branch_id = node["trial"]

    def make_member_node(entry: Column) -> Column:
        pointer = coalesce(
            try_element_at(rules["properties"], entry["key"]),
            rules["additionalProperties"],
        )
        return _make_node(
            concat(path, lit("."), entry["key"]), entry["value"], pointer, branch_id
        )

    def make_item_node(element: Column, index: Column) -> Column:
        pointer = coalesce(get(rules["prefixItems"], index), rules["items"])
        return _make_node(
            concat(path, lit("["), index.cast("string"), lit("]")),
            element,
            pointer,
            branch_id,
        )

    has_member_rules = (
        rules["properties"].isNotNull() | rules["additionalProperties"].isNotNull()
    )
    has_item_rules = rules["prefixItems"].isNotNull() | rules["items"].isNotNull()
    members = when(
        has_member_rules,
        transform(
            map_entries(_get_variant_field(value, "$", _MEMBERS)), make_member_node
        ),
    )
    items = when(
        has_item_rules,
        transform(_get_variant_field(value, "$", _ITEMS), make_item_node),
    )
    return F.filter(
        coalesce(members, items, F.array()), lambda child: child["pointer"].isNotNull()
    )


def find_violations(value: Column, rules: Column) -> Column:
    """Validate a variant to any depth against the rules from `compile_schema_rules`.

    Return violations such as `$.days[2]: maximum`, ordered by nesting level.

    Supports type, enum, const, pattern (Java syntax), multipleOf (up to 20 integer digits and 18 decimals), required,
    properties, additionalProperties, items, prefixItems, uniqueItems, value and size bounds, allOf, and local `$ref`.
    anyOf, oneOf and not are reported last, each as a single violation. An unresolved reference or a pattern that
    cannot be evaluated is reported as a violation for each value it applies to. Other keywords are ignored.
    """

    def lookup_rules(node: Column) -> Column:
        return try_element_at(rules, node["pointer"])

    def annotate_node(node: Column) -> Column:
        return node.withField("json", to_json(node["value"])).withField(
            "rules", lookup_rules(node)
        )

    def get_children(node: Column) -> Column:
        return let(
            lookup_rules(node),
            lambda node_rules: _concat_non_null_arrays(
                _child_nodes(node, node_rules), _branch_nodes(node, node_rules)
            ),
        )

    def collect_errors(nodes: Column) -> Column:
        innermost_first = reverse(
            F.filter(nodes, lambda node: node["rules"]["branches"].isNotNull())
        )
        local_errors = flatten(transform(nodes, _local_errors)).cast(_ERRORS_TYPE)
        return aggregate(innermost_first, local_errors, _with_choice_errors)

    n_branching = size(array_compact(map_values(rules)["branches"]))
    errors = let(
        transform(_walk(value, get_children, n_branching + 1), annotate_node),
        collect_errors,
    )
    return F.filter(errors, lambda error: error["trial"] == _NO_BRANCH_ID)["text"]
